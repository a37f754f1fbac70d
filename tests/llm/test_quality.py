from __future__ import annotations

import random
from collections import Counter

import numpy as np

from roompulse.llm import queries
from roompulse.llm.corpus import read_labels
from roompulse.llm.quality import (
    FEATURES,
    fit_decision_list,
    judge_quality,
    text_statistics,
)
from tests.builders import make_df
from tests.compare import assert_distributed, assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    corpus_database,
    documents,
    edge_case_documents,
    random_text,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    covered = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "b# ", "a\n", "\r\n"], k=n)) for n in range(90)
    ]
    texts += ["x " * 8, "x " * 9, "a\n \n \na\na "]
    actual = text_statistics(documents(spark, enumerate(texts)))
    assert_distributed(actual)
    assert_same_rows(
        actual.select(*BASE_COLUMNS),
        [(i, *reference_statistics(t)) for i, t in enumerate(texts)],
    )


def test_query_matches_reference_sql_and_labels(spark, corpus):
    actual = queries.quality_rules(spark, corpus)
    expected = corpus_database(corpus).execute(queries.TEXT_STATISTICS_SQL).fetchall()
    assert_distributed(actual)
    assert_same_rows(actual.select(*BASE_COLUMNS, "base_failed"), expected)
    labelled = actual.join(read_labels(spark, corpus), "doc_id").toPandas()
    assert not labelled[labelled.base_failed].kept.any()
    assert (labelled.kept == (labelled.quality == 1))[
        ~labelled.base_failed
    ].mean() > 0.98


def test_decision_list_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = rng.random((6000, len(FEATURES)))
    is_low_quality = ((features[:, 0] > 0.6) & (features[:, 3] <= 0.4)) | (
        features[:, 5] > 0.9
    )
    noisy_labels = is_low_quality ^ (rng.random(len(is_low_quality)) < 0.03)
    model = fit_decision_list(features[:4000], ~noisy_labels[:4000], min_margin=4)

    rule_matches = [
        np.all([c.holds(features[4000:]) for c in rule], axis=0) for rule in model.rules
    ]
    assert model.keeps_by_default and len(model.rules) <= 4
    assert (np.any(rule_matches, axis=0) == is_low_quality[4000:]).mean() > 0.99


def test_rules_generalise_to_unlabelled_documents(spark):
    rng = random.Random(2)
    texts = [random_text(rng, rng.randint(25, 90)) for _ in range(160)]
    # The low-quality documents are synthetic.
    texts = [
        text.replace(" ", "## ") if i % 4 == 0 else text for i, text in enumerate(texts)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(80)] + [
        (None, 0),
        (1, None),
        (0, 1),
        (999, 0),
    ]
    actual = judge_quality(
        documents(spark, enumerate(texts)), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert_same_rows(
        actual.select("doc_id", "passes"), [(i, i % 4 > 0) for i in range(160)]
    )


def test_every_edge_case_row_passes_without_labels(spark):
    actual = judge_quality(
        edge_case_documents(spark), make_df(spark, [], LABELS_SCHEMA)
    )
    expected = [
        (doc_id, *reference_statistics(text), True)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(actual.select(*BASE_COLUMNS, "passes"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        judge_quality(
            documents(spark, []), make_df(spark, [(1, 0)], LABELS_SCHEMA)
        ).collect()
        == []
    )
