from __future__ import annotations

import random
import tracemalloc
import zlib

import pytest

from roompulse.llm import queries
from roompulse.llm.corpus import read_labels
from roompulse.llm.toxicity import _normalise, _toxic_spans, score_toxicity
from tests.brute_force import roc_auc
from tests.builders import make_df
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# These insults are made up for the test.
INSULTS = ["grumblewart", "snotgoblin", "dunderclod"]


def random_toxic_text(rng, length):
    return " ".join(
        f"{random_text(rng, length // 4)} {rng.choice(INSULTS)}" for _ in range(4)
    )


def fit_toxicity(docs_df, labels_df):
    """Fit and return a model, asserting that it reproduces the scores returned with it."""
    scored_df, model = score_toxicity(docs_df, labels_df)
    rows = scored_df.select("score", model.score("text")).collect()
    assert len(rows) == docs_df.count() and all(
        stored == recomputed for stored, recomputed in rows
    )
    return model


def collect_scores(model, docs_df):
    return [row[0] for row in docs_df.select(model.score("text")).collect()]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        random_toxic_text(rng, 60) if i % 5 == 0 else random_text(rng, 60)
        for i in range(200)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(201)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, enumerate([*texts, None])),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_texts_regardless_of_insult_position(spark, model):
    rng = random.Random(2)
    toxic_texts = [
        random_toxic_text(rng, 40),
        random_toxic_text(rng, 200).upper(),
        f"{LONG_TEXT} {random_toxic_text(rng, 8) * 40}",
    ]
    assert min(collect_scores(model, documents(spark, enumerate(toxic_texts)))) >= 0.7
    assert (
        max(
            collect_scores(
                model, documents(spark, enumerate([random_text(rng, 50), LONG_TEXT]))
            )
        )
        < 0.3
    )


def test_insult_does_not_match_inside_another_word(spark, model):
    text = " ".join(f"un{word}" for word in INSULTS)
    assert collect_scores(model, documents(spark, [(1, text)]))[0] < 0.3


def test_edge_case_rows_score_low_and_null_is_scored_as_empty_text(spark, model):
    scores = collect_scores(model, edge_case_documents(spark))
    assert len(scores) == len(EDGE_CASE_ROWS) and scores[0] == scores[1]
    assert 0 < min(scores) and max(scores) < 0.3


def test_duplicate_toxic_documents_do_not_inflate_benign_word_scores(spark):
    rng = random.Random(3)
    benign_text = random_text(rng, 60)
    texts = [random_toxic_text(rng, 60) for _ in range(30)] + [
        f"{benign_text} {INSULTS[0]}"
    ] * 60
    texts += [random_text(rng, 60) for _ in range(200)]
    labels_df = make_df(spark, [(i, int(i < 90)) for i in range(290)], LABELS_SCHEMA)
    model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    assert collect_scores(model, documents(spark, [(1, benign_text)]))[0] < 0.3


@pytest.mark.parametrize(
    ("marks", "wanted"), [([], 1 / 2), ([(5, 0)], 1 / 3), ([(5, 1)], 2 / 3)]
)
def test_scores_are_constant_when_a_label_class_is_missing(spark, marks, wanted):
    model = fit_toxicity(
        edge_case_documents(spark), make_df(spark, marks, LABELS_SCHEMA)
    )
    assert collect_scores(model, edge_case_documents(spark)) == pytest.approx(
        [wanted] * len(EDGE_CASE_ROWS)
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        collect_scores(
            fit_toxicity(empty_df, make_df(spark, [(1, 1)], LABELS_SCHEMA)), empty_df
        )
        == []
    )


def test_toxicity_query_is_accurate_on_held_out_labels(spark, data):
    data_dir = str(data / "sf0.1")
    scores_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .join(read_labels(spark, data_dir), "doc_id")
        .toPandas()
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(i).encode()) % 3 == 1 for i in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    # About 6% of the documents labelled toxic were corrupted afterwards and contain no toxic word.
    assert roc_auc(held_out_pdf.score, held_out_pdf.toxic == 1) > 0.95
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.85
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.01


def test_toxic_spans_peak_memory_is_proportional_to_sample_size():
    rng = random.Random(11)
    benign_text = _normalise(random_text(rng, 50_000))
    toxic_text = _normalise(" ".join(random_toxic_text(rng, 200) for _ in range(250)))
    tracemalloc.start()
    try:
        spans = _toxic_spans(toxic_text, benign_text, 20.0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert {span.strip(b"\0") for span in spans} == {
        _normalise(w).strip(b"\0") for w in INSULTS
    }
    assert len(spans) == 1000
    assert peak_bytes < 10 * (len(toxic_text) + len(benign_text))
