"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row row_hash id size length count block data docs slice amount ahead shard slot score
    document dropped component held_out toxic host part words offset stream epoch a.b""".split()

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def random_text(rng: random.Random, length: int) -> str:
    """Generate `length` random words of five to nine letters. Duplicates are very unlikely."""
    letters = (rng.choices(ascii_lowercase, k=rng.randint(5, 9)) for _ in range(length))
    return " ".join(map("".join, letters))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


LONG_TEXT = "\n".join(random_text(random.Random(seed), 500) for seed in range(120))
REPEATED_TEXT = random_text(random.Random(-1), 30)

# (doc_id, text, source)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\x0b\r", "a"),
    (4, "One", "b"),
    (5, LONG_TEXT, "b"),
    (6, REPEATED_TEXT, "a"),
    (6, REPEATED_TEXT, "a"),
    (6, "another text under a used id", None),
    (None, "ÉÀ 😀 长 x İ é \x00 <|endoftext|> it's 1,234", "c"),
    (None, None, None),
    (-7, "one", "b"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    records = [
        (i, t, None, *(source or ["web"]), None if t is None else len(t))
        for i, t, *source in rows
    ]
    return make_df(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_cols = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return rows.withColumns(extra_cols | {"tags": F.create_map(F.lit("k"), F.lit(1))})


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def assert_extra_columns_preserved(rows: list, replaced: Iterable[str] = ()) -> None:
    preserved_cols = set(CONFLICTING_COLUMNS) - set(replaced)
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in preserved_cols
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def corpus_database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a `documents` view of the corpus in `folder`."""
    return duckdb.connect().execute(
        f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
    )
