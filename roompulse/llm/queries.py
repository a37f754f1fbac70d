"""Queries that run each corpus operator on a full table in a folder, with production settings."""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roompulse.llm import corpus
from roompulse.llm.embeddings import embedding_groups
from roompulse.llm.extraction import extract_main_text
from roompulse.llm.jaccard import jaccard_groups
from roompulse.llm.language_model import score_texts
from roompulse.llm.lines import dedup_lines
from roompulse.llm.mixing import mix_sources
from roompulse.llm.packing import pack_best_fit, token_pieces
from roompulse.llm.quality import judge_quality
from roompulse.llm.sharding import assign_shards
from roompulse.llm.text import null_to_empty
from roompulse.llm.toxicity import score_toxicity

SEQUENCE_TOKENS = 2048
SHARDS = 40
TOXICITY_THRESHOLD = 0.7


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold` of `n_folds` stable folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def source_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenise `docs` into pieces that fit a training sequence and add an `ids_crc32` checksum."""
    tokenizer_file = corpus.tokenizer_file("word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, end_id=0, by_word=True)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

TEXT_STATISTICS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS phrase
    FROM placed
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT spot) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS spot FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    classified = judge_quality(
        corpus.documents(spark, folder), corpus.read_labels(spark, folder)
    )
    base_failed = "(n_words < 20 OR 100 * n_repeat_words > 30 * n_words)"
    return classified.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"{base_failed} AS base_failed",
        f"passes AND NOT {base_failed} AS kept",
        "rule",
    )


NEAR_COPY_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * n >= 90 * (a.size + b.size - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    groups = jaccard_groups(corpus.documents(spark, folder), width=3, threshold=0.9)
    return groups.select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document piece a position in a 2,048-token training sequence."""
    pieces = training_pieces(corpus.documents(spark, folder))
    return pack_best_fit(pieces.drop("ids"), SEQUENCE_TOKENS)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(corpus.documents(spark, folder))


def near_copy_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings with the same label and cosine similarity >= 0.98."""
    return embedding_groups(corpus.read_embeddings(spark, folder), threshold=0.98)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, with a third of the labels held out."""
    held_out = in_fold(1, 3).alias("held_out")
    train_labels = corpus.read_labels(spark, folder).filter(~held_out)
    scored, _ = score_toxicity(
        corpus.documents(spark, folder), train_labels, columns=["doc_id"]
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one."""
    text = null_to_empty("text")
    digests = corpus.documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    # A row's shard after growth is only predictable when assignment depends on the key alone.
    null_shard = F.lit(None).cast("int")
    return assign_shards(digests, "doc_id", SHARDS).withColumn(
        "grown_shard", null_shard
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document in a weighted mix the size of the corpus."""
    return mix_sources(corpus.documents(spark, folder), source_weights).usage()


UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS_SQL}, ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute log probability and perplexity per document, with a seventh of them held out."""
    return score_texts(corpus.documents(spark, folder), in_fold(2, 7))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(corpus.pages(spark, folder))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
