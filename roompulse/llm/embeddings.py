"""Near-duplicate vector detection with random-hyperplane LSH (Charikar 2002).

In each hash table, a vector's key encodes which side of several random hyperplanes it lies on.
Vectors that collide in any table are verified by exact cosine similarity. Large buckets are split
into tiles, and each tile emits link counts and a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.llm.arrays import spanning_links
from roompulse.llm.groups import (
    components,
    map_tiles,
    tile_pair_mask,
    num_parts_sql,
    assign_tiles,
    with_components,
    with_summary,
)
from roompulse.llm.tables import store
from roompulse.operators.skew import salted_lookup_join

TILE_VECTORS = 128

# Extra key bits beyond those needed to index the vectors, so random collisions are rare.
_SPARE_BITS = 4


def choose_lsh_params(
    num_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Choose `(tables, bits)` for a false negative rate of at most `miss_rate` at `threshold`."""
    num_bits = num_vectors.bit_length() + _SPARE_BITS
    p_collision = (1 - math.acos(threshold) / math.pi) ** num_bits
    return (
        1
        if p_collision == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-p_collision))
    ), num_bits


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors of the same dimension into a matrix with L2-normalised rows."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _lsh_keys(vector_col: str, num_tables: int, num_bits: int, seed: int) -> Column:
    def hash_signs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            dims = pc.list_value_length(vectors).to_numpy()
            keys = np.empty((len(vectors), num_tables), np.int64)
            for dim in np.unique(dims):
                indices = np.flatnonzero(dims == dim)
                matrix = _to_unit_matrix(vectors.take(indices))
                rng = np.random.default_rng(seed)
                for table in range(num_tables):
                    sign_bits = matrix @ rng.standard_normal((dim, num_bits)) > 0
                    keys[indices, table] = sign_bits @ (1 << np.arange(num_bits))
            yield pa.ListArray.from_arrays(
                range(0, keys.size + 1, num_tables), keys.ravel()
            )

    return F.arrow_udf(hash_signs, "array<long>")(vector_col)


def _build_tiles(hashed: DataFrame, tile_vectors: int) -> DataFrame:
    """Partition each bucket with multiple vectors and replicate the vectors to their tiles."""
    keys = hashed.selectExpr(
        "id", "label", "size(embedding) AS length", "posexplode(keys)"
    )
    postings = keys.selectExpr(
        "id", "pos AS table", "xxhash64(label, length, pos, col) AS bucket"
    )
    bucket_sizes = postings.groupBy("bucket").count().filter("count > 1")
    part_counts = bucket_sizes.selectExpr(
        "bucket", f"{num_parts_sql(f'count / {tile_vectors}')} AS parts"
    )
    return assign_tiles(
        salted_lookup_join(postings, part_counts, "bucket").join(
            hashed.drop("label"), "id"
        )
    )


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each `id`'s number of matching rows (`links`) and a connected `root`, per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        unit_vectors = _to_unit_matrix(tile["embedding"])
        adjacency = np.triu(
            unit_vectors @ unit_vectors.T >= threshold
        ) & tile_pair_mask(tile)
        # Count each pair only in the first hash table where it collides.
        keys = np.asarray(pc.list_flatten(tile["keys"])).reshape(len(unit_vectors), -1)
        for earlier_keys in keys.T[
            : tile["table"][0].as_py() if adjacency.any() else 0
        ]:
            adjacency &= earlier_keys[:, None] != earlier_keys

        ids = tile["id"].to_numpy()
        degrees = (adjacency | adjacency.T) @ tile["copies"].to_numpy()
        member_indices, root_indices = spanning_links(adjacency)
        roots = ids.copy()
        roots[member_indices] = ids[root_indices]
        return pa.table(
            {
                "id": ids[degrees > 0],
                "links": degrees[degrees > 0],
                "root": roots[degrees > 0],
            }
        )

    tile_keys = ["bucket", "table", "low", "high"]
    return map_tiles(tiles, tile_keys, verify_tile, "id long, links long, root long")


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-4,
    seed: int = 0,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Link rows with the same `label` and an `embedding` cosine similarity of at least `threshold`.

    Returns `(vec_id, n_links, component_id, kept)` for every row: the number of directly linked
    rows, the smallest `vec_id` in its connected component, and whether that is the row's own ID.
    Pairs below the threshold are never linked. A pair at the threshold is missed with probability
    `miss_rate`, and more similar pairs less often.

    A row has no links if its label is null or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions never link. Identical vectors, as in
    duplicate rows, always do. A null `vec_id` links like any other but is never kept. Other columns
    are ignored, and empty input gives empty output.
    """
    is_valid = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> abs(x) < double('Infinity'))"""
    keyed = vectors.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"IF({is_valid}, xxhash64(label, embedding), NULL) AS id",
    )
    by_vector = keyed.filter("id IS NOT NULL").groupBy("id", "label")
    deduplicated = store(
        by_vector.agg(
            F.first("embedding").alias("embedding"), F.count("*").alias("copies")
        ),
        size="count(*)",
    )
    lsh_params = choose_lsh_params(deduplicated.figures["size"], threshold, miss_rate)
    hashed = store(
        deduplicated.rows.withColumn("keys", _lsh_keys("embedding", *lsh_params, seed))
    ).rows
    deduplicated.free()
    matches = store(
        _verify_candidates(_build_tiles(hashed, tile_vectors), threshold)
    ).rows

    link_counts = hashed.selectExpr("id", "copies - 1 AS links").union(
        matches.select("id", "links")
    )
    degrees = store(link_counts.groupBy("id").agg(F.sum("links").alias("n_links"))).rows
    nodes = with_components(
        degrees, components(matches.selectExpr("id AS src", "root AS dst"))
    )
    id_mapping = store(keyed.select("vec_id", "id")).rows
    labelled = store(
        salted_lookup_join(id_mapping.filter("id IS NOT NULL"), nodes, "id")
    ).rows
    grouped = with_summary(labelled, "component", component_id="min(vec_id)")
    invalid_rows = id_mapping.filter("id IS NULL").selectExpr("vec_id", "0L", "vec_id")
    result = grouped.select("vec_id", "n_links", "component_id").union(invalid_rows)
    return result.withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))
