from __future__ import annotations

import random

import pytest
from roompulse.llm.__main__ import main
from roompulse.llm.corpus import documents as read_documents
from roompulse.llm.corpus import read_labels
from tests.llm import samples


def test_cli_runs_single_operator(spark, corpus, tmp_path):
    main(["document_shards", corpus, "--output", f"{tmp_path}/shards"])
    assert (
        spark.read.parquet(f"{tmp_path}/shards").count()
        == read_documents(spark, corpus).count()
    )
