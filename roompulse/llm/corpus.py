"""Readers for the corpus tables, each stored as `NAME.parquet` in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roompulse.session import ensure_parallelism
from roompulse.sources.archive import table_location


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(folder, name).path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: `(doc_id, text, lang, source, n_chars)`."""
    return ensure_parallelism(_read_table(spark, folder, "documents"))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read `(doc_id, quality, toxic)` for the labelled documents; each label is 0 or 1."""
    return _read_table(spark, folder, "labels")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages table: `(page_id, url, html)`."""
    return _read_table(spark, folder, "pages")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings table: `(vec_id, embedding, label)`."""
    return _read_table(spark, folder, "embeddings")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
