"""Find rooms with similar friend sets using an exact Jaccard self-join.

Identical friend sets are deduplicated first. Candidate pairs come from prefix filtering (Xiao
et al., 2008): with members sorted by ascending frequency, sufficiently similar sets must share
a member in their prefixes. Only prefix members are used as join keys, and popular rooms sort
last in every set. Candidates are verified against the full sets; no qualifying pair is missed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roompulse.functions.ids import set_fingerprint
from roompulse.operators.ordering import running_totals
from roompulse.operators.skew import (
    KeySalter,
    transform_by_group_size,
    grid_join,
    salted_lookup_join,
    get_shard_rows,
    with_group_aggregates,
)
from roompulse.scratch import materialize


def _order_by_frequency(members: DataFrame) -> DataFrame:
    """Add `remaining`, the suffix length at each member, to `(set_id, size, member)` rows.

    This equals the member's position by descending frequency. Members of only one set are dropped.
    """
    order = [F.desc("holders"), "bucket", "member"]

    def rank_small_sets(sets: DataFrame) -> DataFrame:
        position = F.row_number().over(Window.partitionBy("set_id").orderBy(*order))
        return sets.withColumn("members_upto", position)

    def rank_large_sets(sets: DataFrame) -> DataFrame:
        sliced = sets.selectExpr("*", "(-holders, bucket) AS slice", "1 AS members")
        return running_totals(sliced, ["set_id"], order, "members")

    # The hash bucket is only used to split a large set's equal-frequency members into slices.
    frequencies = with_group_aggregates(members, "member", holders="count(*)")
    shared = frequencies.filter("holders > 1").withColumn(
        "bucket", F.pmod(F.xxhash64("member"), 1024)
    )
    ranked = transform_by_group_size(
        materialize(shared), "set_id", rank_small_sets, rank_large_sets
    )
    return ranked.selectExpr("set_id", "size", "member", "members_upto AS remaining")


def _count_shared_members(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Add the number of `shared` members to each candidate pair using array intersection.

    Sets too large for one array are hash-partitioned. Partition counts are powers of two, so each
    partition of the larger set maps to exactly one partition of the smaller set.
    """

    def num_parts_expr(size_col: str) -> str:
        return f"shiftleft(1L, int(ceil(log2(ceil({size_col} / {get_shard_rows(members.sparkSession)})))))"

    part = F.expr(f"pmod(xxhash64(member), {num_parts_expr('size')}) AS part")
    arrays = materialize(
        members.groupBy("set_id", part).agg(F.collect_list("member").alias("own"))
    )
    part_pairs = candidates.selectExpr(
        "*", f"explode(sequence(0, {num_parts_expr('size_b')} - 1)) AS part_b"
    )
    joined = part_pairs = part_pairs.withColumn(
        "part_a", F.expr(f"part_b % {num_parts_expr('size_a')}")
    )
    for side in "ab":
        side_arrays = arrays.toDF(side, f"part_{side}", f"members_{side}")
        joined = KeySalter.of(part_pairs, side).join(
            joined, side_arrays, also_on=[f"part_{side}"]
        )
    shared_count = F.sum(F.size(F.array_intersect("members_a", "members_b")))
    return joined.groupBy(candidates.columns).agg(shared_count.alias("shared"))


def _find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(a, b, shared, jaccard)` for pairs of distinct sets at or above `threshold`."""
    p, q = threshold.as_integer_ratio()

    def meets_threshold(overlap_expr: str) -> str:
        return f"{overlap_expr} * {p + q} >= (size_a + size_b) * {p}"

    # Prefix filter for threshold t: the suffix starting at the first shared member must fit the
    # required overlap, a fraction t of the larger set `b` and 2t / (1 + t) of the smaller set `a`.
    prefixes = materialize(
        _order_by_frequency(members).filter(f"remaining * {q} >= size * {p}")
    )
    short_prefixes = prefixes.filter(f"remaining * {p + q} >= size * {2 * p}")
    prefix_matches = grid_join(
        short_prefixes.toDF("a", "size_a", "member", "remaining_a"),
        prefixes.toDF("b", "size_b", "member", "remaining_b"),
        "member",
    )
    candidates = materialize(
        prefix_matches.filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(meets_threshold("least(remaining_a, remaining_b)"))
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )
    return (
        _count_shared_members(candidates, members)
        .filter(meets_threshold("shared"))
        .selectExpr(
            "a", "b", "shared", "shared / (size_a + size_b - shared) AS jaccard"
        )
    )


def _group_equal_sets(links: DataFrame, min_friends: int) -> DataFrame:
    """Map rooms with at least `min_friends` to a `set_id`, the lowest `rid` with that friend set."""
    sets = links.groupBy("rid").agg(
        F.count("*").alias("size"), set_fingerprint("friend_rid").alias("content")
    )
    eligible_sets = materialize(sets.filter(F.col("size") >= min_friends))
    return with_group_aggregates(eligible_sets, "content", set_id="min(rid)").drop(
        "content"
    )


def _expand_to_room_pairs(set_pairs: DataFrame, rooms: DataFrame) -> DataFrame:
    """Expand each pair of friend sets into all pairs of rooms that have those sets."""
    expanded_a = materialize(
        grid_join(set_pairs, rooms.selectExpr("set_id AS a", "rid AS one"), "a")
    )
    room_pairs = grid_join(
        expanded_a, rooms.selectExpr("set_id AS b", "rid AS other"), "b"
    )
    return room_pairs.filter("a <> b OR one < other").selectExpr(
        "least(one, other) AS rid_a",
        "greatest(one, other) AS rid_b",
        "shared",
        "jaccard",
    )


def find_similar_rooms(
    links: DataFrame, threshold: float = 0.6, min_friends: int = 5
) -> DataFrame:
    """Return `(rid_a, rid_b, shared, jaccard)` at or above `threshold`, given distinct `links`."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    links = materialize(links)
    rooms = materialize(_group_equal_sets(links, min_friends))
    distinct_sets = rooms.filter("rid = set_id")
    set_links = salted_lookup_join(links, distinct_sets, "rid")
    members = materialize(
        set_links.selectExpr("set_id", "size", "friend_rid AS member")
    )

    similar_pairs = _find_similar_sets(
        members, Fraction(threshold).limit_denominator(10_000)
    )
    identical_pairs = distinct_sets.selectExpr(
        "set_id AS a", "set_id AS b", "size", "1D"
    )
    return _expand_to_room_pairs(
        materialize(similar_pairs.union(identical_pairs)), rooms
    )
