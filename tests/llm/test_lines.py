from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roompulse.llm import lines, queries, tables
from roompulse.llm.edit_distance import _prefix_lower_bound, similar
from roompulse.llm.simhash import (
    _CLAUSE_PATTERN,
    BLOCKS,
    LANE_BITS,
    LETTER_PATTERN,
    normalise,
    simhash,
)
from tests.builders import make_df
from tests.compare import assert_distributed, assert_same_rows
from tests.llm import samples
from tests.llm.samples import documents, replace_random_words, random_text


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def is_similar(a, b):
    return 5 * edit_distance(a, b) <= max(len(a), len(b))


def test_simhash_bits_are_majority_vote_of_word_hashes_per_block(spark):
    rng = random.Random(1)
    df = make_df(
        spark, [(random_text(rng, n),) for n in (*range(1, 40), 5001)], "line string"
    )
    hashes = F.expr(
        "transform(split(line, ' '), word -> shiftrightunsigned(xxhash64(word), 1))"
    )
    for row in simhash(df.withColumn("hashes", hashes)).collect():
        for block in range(BLOCKS):
            block_hashes, signs = [h for h in row.hashes if h >> 61 == block], row[
                f"signs_{block}"
            ]
            assert (signs is None) == (not block_hashes)
            for bit in (
                lane * LANE_BITS + shift for lane in range(4) for shift in range(5)
            ):
                margin = 2 * sum(h >> bit & 1 for h in block_hashes) - len(block_hashes)
                assert margin == 0 or signs >> bit & 1 == (margin > 0)


def test_similar_matches_reference_edit_distance(spark):
    rng = random.Random(2)
    texts = [
        rng.choices(["a", "ab", "bé", "abab"], k=rng.randint(1, 9)) for _ in range(400)
    ]
    pairs = [
        (t, t[:pos] + rng.choice(texts)[:2] + t[pos + 1 :])
        for t in texts
        for pos in (0, 3)
    ]
    pairs += [(texts[0], texts[0]), (texts[1] * 5, texts[1] * 6)]
    pairs = [(" ".join(a), " ".join(b)) for a, b in pairs]
    df = make_df(spark, pairs, "a string, b string")
    actual = [
        row[0] for row in df.select(similar(F.col("a"), F.col("b"), 0.8)).collect()
    ]
    assert actual == [is_similar(a, b) for a, b in pairs]
    assert 100 < sum(actual) < 700


@pytest.mark.parametrize(("word", "wanted"), [("abcdefx", True), ("abcdexy", False)])
def test_similar_handles_long_lines_with_no_shared_words(spark, word, wanted):
    pair = [" ".join([token] * 600) for token in ("abcdefg", word)]
    df = make_df(spark, [pair], "a string, b string")
    assert df.select(similar(F.col("a"), F.col("b"), 0.8)).first()[0] == wanted


def test_groups_match_brute_force(salting_spark):
    rng = random.Random(3)
    texts = [random_text(rng, 9) for _ in range(6)]
    for _ in range(110):
        texts.append(replace_random_words(rng, rng.choice(texts), rng.randint(0, 2)))
    rng.shuffle(texts)
    docs = documents(salting_spark, enumerate(texts))

    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(texts[a], texts[b])]
    expected_ids = set(
        samples.reference_connected_components(range(len(texts)), edges).values()
    )
    assert {
        row.doc_id for row in lines.dedup_lines(docs, drop_emptied=True).collect()
    } == expected_ids


def test_recall_is_high_for_edited_lines_down_to_similarity_threshold(spark):
    rng = random.Random(5)
    edits = [2, 4, 6, 8, 12] * 40
    originals = [random_text(rng, 40) for _ in edits]
    near_duplicates = [
        replace_random_words(rng, line, count) for line, count in zip(originals, edits)
    ]
    texts = [*originals, *near_duplicates]
    docs = documents(spark, enumerate(texts))
    pairs = docs.crossJoin(docs.selectExpr("doc_id AS earlier", "text AS other"))
    is_match = (
        "levenshtein(text, other, int(greatest(length(text), length(other)) / 5)) >= 0"
    )
    duplicate_ids = {
        row.doc_id for row in pairs.filter(f"earlier < doc_id AND {is_match}").collect()
    }
    removed_ids = {
        row.doc_id for row in lines.dedup_lines(docs).collect() if not row.text
    }

    assert len(duplicate_ids) >= 150 and removed_ids <= duplicate_ids
    assert len(removed_ids) >= 0.98 * len(duplicate_ids)
    assert removed_ids >= {
        doc_id for doc_id, count in enumerate(edits, len(edits)) if count <= 4
    }


def test_removes_near_duplicates_and_preserves_other_lines_in_order(spark):
    rng = random.Random(4)
    originals = [random_text(rng, rng.randint(15, 80)) for _ in range(200)]
    unique_lines = [random_text(rng, 12) for _ in originals]
    near_duplicates = [
        f"{replace_random_words(rng, line, 1).upper()}!\n\n{rest}\n---"
        for line, rest in zip(originals, unique_lines)
    ]
    rows = [
        (0, "\n".join([*originals, originals[0]])),
        *enumerate(near_duplicates, 1),
        (None, unique_lines[0]),
    ]
    expected = [
        (0, "\n".join(originals)),
        (None, ""),
        *enumerate((f"\n{t}\n---" for t in unique_lines), 1),
    ]
    assert_same_rows(
        lines.dedup_lines(documents(spark, rows)), documents(spark, expected)
    )


def test_ignores_case_and_punctuation_even_in_short_lines(spark):
    original = "Go up\nRead on\nRead more\nmore, more"
    docs = documents(
        spark, [(1, original), (2, "go  UP!\n[read on]\nREAD-MORE\r\nMore more\ngo on")]
    )
    assert_same_rows(lines.dedup_lines(docs).select("text"), [(original,), ("go on",)])


def test_dedup_of_lines_with_few_words_matches_brute_force(spark):
    # The page footers and the Chinese, Thai and Latin character sequences are synthetic.
    rng = random.Random(6)
    texts = ["page 12 of 340", "page 13 of 340"]
    texts += ["".join(rng.choices("xyz", k=rng.randint(3, 14))) for _ in range(150)]
    for base_codepoint, alphabet_size in ((0x4E00, 2000), (0x0E01, 46)):
        for size in (5, 9, 13, 14, 15, 16, 17, 40, 120):
            for removed in (0, 1):
                line = "".join(
                    chr(base_codepoint + rng.randrange(1, alphabet_size))
                    for _ in range(size)
                )
                texts += [
                    line,
                    line[: size // 2]
                    + chr(base_codepoint)
                    + line[size // 2 + removed :],
                ]

    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(texts[a], texts[b])]
    expected_ids = set(
        samples.reference_connected_components(range(len(texts)), edges).values()
    )
    actual = lines.dedup_lines(
        documents(spark, enumerate(texts)), drop_emptied=True
    ).collect()
    assert {row.doc_id for row in actual} == expected_ids


def test_query_removes_duplicate_lines_without_python_udfs(spark, corpus, monkeypatch):
    def check_and_store(df, **metrics):
        assert_distributed(df)
        return tables.store(df, **metrics)

    monkeypatch.setattr(lines, "store", check_and_store)
    deduped_df = queries.deduplicated_lines(spark, corpus)
    assert_distributed(deduped_df)
    texts = dict(
        samples.corpus_database(corpus)
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    rows = deduped_df.collect()
    output_lines = [
        line
        for row in rows
        for line in row.text.split("\n")
        if any(map(str.isalnum, line))
    ]
    distinct_lines = {line for text in texts.values() for line in text.split("\n")}
    assert len(rows) == len(texts)
    assert (
        0.9 * len(distinct_lines)
        < len(output_lines)
        == len(set(output_lines))
        < len(distinct_lines)
    )


@pytest.mark.parametrize("drop_emptied", [False, True])
def test_preserves_columns_of_edge_case_rows(spark, drop_emptied):
    actual = lines.dedup_lines(
        samples.edge_case_documents(spark), drop_emptied=drop_emptied
    ).collect()
    expected = [row[:2] for row in samples.EDGE_CASE_ROWS if row[0] != 4] + [
        (4, "")
    ] * (not drop_emptied)
    assert_same_rows([row[:2] for row in actual], expected)
    samples.assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert lines.dedup_lines(documents(spark, [])).collect() == []


def test_long_lines_with_shared_vocabulary_avoid_spurious_collisions(
    spark, monkeypatch
):
    rng = random.Random(7)
    original_neighbours = lines._neighbours
    posting_counts = []
    vocabulary = random_text(rng, 300).split()
    texts = [" ".join(rng.choices(vocabulary, k=150)) for _ in range(300)]
    near_duplicates = [replace_random_words(rng, text, 20) for text in texts[:3]]

    def neighbours_spy(postings, lines_df):
        posting_counts.append(postings.count())
        return original_neighbours(postings, lines_df)

    monkeypatch.setattr(lines, "_neighbours", neighbours_spy)
    deduped_df = lines.dedup_lines(
        documents(spark, enumerate(texts + near_duplicates)), drop_emptied=True
    )
    assert {row.doc_id for row in deduped_df.collect()} == set(range(len(texts)))
    assert sum(posting_counts) < len(texts)


def test_prefix_lower_bound_prunes_unrelated_lines(spark):
    rng = random.Random(8)
    texts = [random_text(rng, 60) for _ in range(40)]
    pairs = [(text, random_text(rng, 60), True) for text in texts]
    pairs += [
        (text, random_text(rng, 6) + text[pos:], False)
        for pos, text in enumerate(texts)
    ]
    bound_col = _prefix_lower_bound(F.col("a"), F.col("b"), F.lit(96))
    df = make_df(spark, pairs, "a string, b string, unrelated boolean")
    actual = df.select("unrelated", bound_col, F.levenshtein("a", "b"))
    for unrelated, lower_bound, distance in actual.collect():
        assert lower_bound <= distance and (lower_bound > 96) == unrelated


def test_lines_sharing_only_a_prefix_are_pruned_by_suffix(spark, monkeypatch):
    rng = random.Random(9)
    passage = random_text(rng, 40)
    texts = [f"{passage} {random_text(rng, 60)}" for _ in range(20)]
    error_col = F.raise_error("compared word by word").cast("int")
    monkeypatch.setattr(
        "roompulse.llm.edit_distance._greedy_distance", lambda a, b: error_col
    )
    docs = documents(spark, enumerate(texts))
    assert_same_rows(lines.dedup_lines(docs), docs)


def test_unlikely_match_hint_does_not_change_similarity_result(spark):
    rng = random.Random(10)
    texts = [random_text(rng, rng.randint(1, 40)).replace("e", "é") for _ in range(300)]
    pairs = [
        (t, replace_random_words(rng, t, rng.randint(0, t.count(" ") // 2)))
        for t in texts
    ]
    pairs += [(t, random_text(rng, 2) + t[: -rng.randint(1, 30)]) for t in texts]
    pairs += [(t, t[rng.randint(1, 30) :] + random_text(rng, 2)) for t in texts]
    df = make_df(spark, [(a, b.strip()) for a, b in pairs], "a string, b string")
    reference_col = F.expr("5 * levenshtein(a, b) <= greatest(length(a), length(b))")
    actual, expected = zip(
        *df.select(similar(F.col("a"), F.col("b"), 0.8, True), reference_col).collect()
    )
    assert actual == expected
    assert 200 < sum(actual) < 700


def test_short_lines_and_lines_sharing_a_passage_skip_greedy_distance(
    spark, monkeypatch
):
    rng = random.Random(11)
    passage = random_text(rng, 60)

    def pad_passage(words_before, words_after):
        return f"{random_text(rng, words_before)} {passage} {random_text(rng, words_after)}"

    paddings = [(20, 20), (4, 30), (30, 4), (2, 8), (8, 2)]
    pairs = [
        (pad_passage(*padding), pad_passage(*padding), True) for padding in paddings
    ]
    pairs += [
        (line := random_text(rng, 10), replace_random_words(rng, line, n), False)
        for n in range(1, 6)
    ]
    error_col = F.raise_error("compared word by word").cast("int")
    monkeypatch.setattr(
        "roompulse.llm.edit_distance._greedy_distance", lambda a, b: error_col
    )
    df = make_df(spark, pairs, "a string, b string, doubtful boolean")
    actual = df.select(
        similar(F.col("a"), F.col("b"), 0.8, F.col("doubtful"))
    ).collect()
    assert [row[0] for row in actual] == [is_similar(a, b) for a, b, _ in pairs]
    assert [row[0] for row in actual[:5]] == [False, False, False, True, True]


def test_lines_sharing_a_passage_are_compared_without_materialising_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(12)
    pair_counts = []
    lookup_texts = lines._texts
    passage = random_text(rng, 24)
    originals = [
        f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(120)
    ]
    near_duplicates = [replace_random_words(rng, text, 3) for text in originals[:40]]

    def assign_single_leader(lines_df, phrased, sketches):
        """Assign one leader to all lines so duplicates can only match through its neighbourhood."""
        leader_id = lines_df.filter(F.col("text") == originals[-1]).first().id
        candidates = lines_df.select(
            F.lit(leader_id).alias("leader"), "id", F.lit(False).alias("keyed")
        )
        return candidates.filter("id <> leader")

    def texts_spy(lines_df, pairs):
        pair_counts.append(pairs.count())
        return lookup_texts(lines_df, pairs)

    monkeypatch.setattr(lines, "_candidates", assign_single_leader)
    monkeypatch.setattr(lines, "_texts", texts_spy)
    deduped_df = lines.dedup_lines(
        documents(spark, enumerate(originals + near_duplicates)), drop_emptied=True
    )
    assert {row.doc_id for row in deduped_df.collect()} == set(range(len(originals)))
    assert max(pair_counts) <= len(originals + near_duplicates)


def test_clause_level_normalisation_matches_word_level(spark):
    # The garbled lines are synthetic.
    rng = random.Random(13)
    texts = [
        "".join(rng.choices("aÉ7长́😀   ,-\t\xa0", k=size % 40)) for size in range(400)
    ]
    long_text = random_text(rng, 100_000)
    df = make_df(spark, [(text,) for text in (*texts, long_text, None)], "text string")
    words = F.regexp_extract_all(F.lower("text"), F.lit(f"{LETTER_PATTERN}+"), 0)
    assert df.filter(
        ~normalise(F.col("text")).eqNullSafe(F.concat_ws(" ", words))
    ).isEmpty()
    assert (
        df.select(F.max(F.regexp_count("text", F.lit(_CLAUSE_PATTERN)))).first()[0]
        <= 20
    )
