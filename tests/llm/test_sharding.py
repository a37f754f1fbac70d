from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from roompulse.llm import queries
from roompulse.llm.sharding import (
    HashRing,
    assign_shards,
    shard_capacities,
    plan_shard_placement,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
)


def rows_per_shard(rows, num_shards):
    """Return each shard's row count, asserting that its slots are contiguous from zero."""
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return [len(slots[shard]) for shard in range(num_shards)]


@pytest.mark.parametrize("slack", [0, 0.2])
def test_placement_skips_only_full_shards(slack):
    rng = random.Random(1)
    owners = HashRing(7, 5).owners
    for _ in range(100):
        arc_counts = {
            arc: rng.choice([1, 2, 30, 900])
            for arc in rng.sample(range(35), rng.randint(1, 35))
        }
        capacities = shard_capacities(sum(arc_counts.values()), 7, slack)
        runs, placed_counts, shard_sizes = (
            plan_shard_placement(arc_counts, owners, capacities),
            Counter(),
            Counter(),
        )
        for run in runs:
            assert (run.first_rank, run.first_slot) == (
                placed_counts[run.arc],
                shard_sizes[run.shard],
            )
            placed_counts[run.arc] += run.places
            shard_sizes[run.shard] += run.places
        assert placed_counts == arc_counts and all(
            shard_sizes[shard] <= capacities[shard] for shard in shard_sizes
        )
        for run in runs:
            clockwise = owners[run.arc :] + owners[: run.arc]
            assert all(
                shard_sizes[s] == capacities[s]
                for s in clockwise[: clockwise.index(run.shard)]
            )


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        dict(
            assign_shards(spark.range(40_000), "id", n, slack=0.1)
            .select("id", "shard")
            .collect()
        )
        for n in (20, 21)
    )
    assert max(Counter(before.values()).values()) <= 2200
    assert sum(before[key] != after[key] for key in before) < 1.5 * 40_000 / 21


def test_hot_key_overflows_and_shards_are_written_in_slot_order(spark, tmp_path):
    df = spark.range(3001).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS key")
    assigned_df = assign_shards(df, "key", 10)
    assert sorted(rows_per_shard(assigned_df.collect(), 10)) == [300] * 9 + [301]
    assert_same_rows(assign_shards(df.repartition(5), "key", 10), assigned_df)

    write_shards(assigned_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=3/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(300))


def test_document_shards_query_balances_rows_and_checksums_full_text(spark, corpus):
    rows = queries.document_shards(spark, corpus).collect()
    source_rows = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in source_rows}
    expected = [
        (i, len(text) + 16, zlib.crc32(text), "rows") for i, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert max(rows_per_shard(rows, 40)) - min(rows_per_shard(rows, 40)) <= 1


def test_every_edge_case_row_is_assigned_a_slot(spark):
    rows = assign_shards(edge_case_documents(spark), "doc_id", 40).collect()
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in EDGE_CASE_ROWS])
    assert max(rows_per_shard(rows, 40)) == 1
    assert_extra_columns_preserved(rows, replaced=["shard", "slot"])


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), "doc_id", 40).collect() == []
