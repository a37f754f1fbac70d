"""Build the friend graph from room documents.

Each friend entry is an edge from the document's room to the friend. Document ids are read as
unsigned and friend ids as stored, so a room with a negative stored id becomes two vertices. This
keeps ranks comparable with existing reports; set `unsigned_friends` to merge them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.functions.ids import to_unsigned_id
from roompulse.operators.rooms import valid_documents, explode_friend_entries
from roompulse.operators.skew import KeySalter, find_skewed_keys
from roompulse.scratch import materialize


@dataclass(frozen=True)
class Graph:
    """A directed multigraph: `rooms(id)`, one row per document, and `edges(src, dst)`."""

    rooms: DataFrame
    edges: DataFrame

    def mentions(self) -> DataFrame:
        """Return the `id` of every room and edge endpoint, including duplicates."""
        return self.rooms.select("id").union(edge_endpoints(self.edges))

    def vertices(self) -> DataFrame:
        """Return the distinct `id` values of all rooms and edge endpoints."""
        return self.mentions().distinct()

    def counted_edges(self) -> DataFrame:
        """Aggregate parallel edges into `(src, dst, copies)`, unless already aggregated."""
        if "copies" in self.edges.columns:
            return self.edges.select("src", "dst", "copies")
        return self.edges.groupBy("src", "dst").agg(F.count("*").alias("copies"))

    def arcs(self) -> DataFrame:
        """Return the distinct directed edges, excluding self-loops."""
        return self.edges.filter("src <> dst").select("src", "dst").distinct()

    def pairs(self) -> DataFrame:
        """Return the edges of the undirected simple graph."""
        return to_undirected(self.edges)


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges with `src < dst`, excluding self-loops."""
    non_loop_edges = edges.filter("src <> dst")
    return non_loop_edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return both endpoints of every edge as `id`."""
    return edges.selectExpr("explode(array(src, dst)) AS id")


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass over `edges`."""
    attribute_cols = edges.drop("src", "dst").columns
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *attribute_cols
    )


def with_endpoint_columns(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add the columns of `vertices(id, ...)` to distinct edges, prefixed `src_` and `dst_`.

    Edges with an endpoint missing from `vertices` are dropped. Both joins salt skewed keys.
    """
    skewed_keys = find_skewed_keys(edge_endpoints(edges), "id")
    columns = vertices.drop("id").columns
    joined = edges
    for endpoint in ("src", "dst"):
        renamed = vertices.selectExpr(
            f"id AS {endpoint}", *(f"{c} AS {endpoint}_{c}" for c in columns)
        )
        joined = KeySalter(endpoint, skewed_keys).join(joined, renamed)
    return joined


def _with_endpoints(entries: DataFrame, unsigned_friends: bool) -> DataFrame:
    target = to_unsigned_id("friend_rid") if unsigned_friends else F.col("friend_rid")
    return entries.withColumns({"src": to_unsigned_id("rid"), "dst": target})


def build_friend_graph(docs: DataFrame, unsigned_friends: bool = False) -> Graph:
    """Build the graph from `docs`, keeping parallel edges and self-loops. Only ids are read."""
    rooms = valid_documents(docs).select(to_unsigned_id("rid").alias("id"))
    return Graph(
        rooms,
        _with_endpoints(explode_friend_entries(docs), unsigned_friends).select(
            "src", "dst"
        ),
    )


def labelled_edges(docs: DataFrame, unsigned_friends: bool = False) -> DataFrame:
    """Return edges as `(doc_seq, pos, src, dst, name)`, with each entry's position and name."""
    entries = explode_friend_entries(docs, "name", carry=("doc_seq",))
    return _with_endpoints(entries, unsigned_friends).select(
        "doc_seq", "pos", "src", "dst", "name"
    )


def build_name_lookup(edges: DataFrame) -> DataFrame:
    """Map each friend `id` in labelled edges to the `name` from its first mention, even if null.

    `first_doc_seq`, `mentions` and `distinct_names` indicate how reliable the name is.
    """
    mention_stats = edges.groupBy(F.col("dst").alias("id")).agg(
        F.min(F.struct("doc_seq", "pos", "name")).alias("first"),
        F.count("*").alias("mentions"),
        F.count_distinct("name").alias("distinct_names"),
    )
    return mention_stats.selectExpr(
        "id",
        "first.name",
        "first.doc_seq AS first_doc_seq",
        "mentions",
        "distinct_names",
    )


def with_names(df: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Left join `name` onto rows with a unique `id`; null for rooms that are in no friend list."""
    return df.join(name_lookup.select("id", "name"), "id", "left")


def labelled_rooms(docs: DataFrame, unsigned_friends: bool = False) -> DataFrame:
    """Return `(id, name, documents)` for rooms with a document, using names from friend lists."""
    return build_vertex_table(docs, unsigned_friends=unsigned_friends).filter(
        "documents > 0"
    )


def build_vertex_table(
    docs: DataFrame, default_name: str = "", unsigned_friends: bool = False
) -> DataFrame:
    """Return `(id, name, documents)` per vertex. Vertices without a document get `default_name`."""
    rooms = (
        build_friend_graph(docs)
        .rooms.groupBy("id")
        .agg(F.count("*").alias("documents"))
    )
    name_lookup = build_name_lookup(labelled_edges(docs, unsigned_friends))
    return rooms.join(name_lookup, "id", "full").select(
        "id",
        F.when(F.isnull("documents"), default_name)
        .otherwise(F.col("name"))
        .alias("name"),
        F.expr("coalesce(documents, 0) AS documents"),
    )


def graph_size(graph: Graph) -> DataFrame:
    """Return one row of raw edge and document counts, deduplicated counts and self-loops."""
    # Represent vertices as pairs with a null `dst`, so one aggregation deduplicates them and edges.
    stack_expr = (
        "stack(3, src, dst, 1, src, NULL, 0, dst, NULL, 0) AS (src, dst, copies)"
    )
    pairs = graph.edges.selectExpr(stack_expr).union(
        graph.rooms.selectExpr("id", "NULL", "1")
    )
    return (
        pairs.groupBy("src", "dst")
        .agg(F.sum("copies").alias("copies"))
        .selectExpr(
            "coalesce(sum(copies) FILTER (WHERE dst IS NOT NULL), 0) AS edge_num",
            "coalesce(sum(copies) FILTER (WHERE dst IS NULL), 0) AS vertex_num",
            "count(dst) AS distinct_edges",
            "count_if(dst IS NULL) AS distinct_vertices",
            "coalesce(sum(copies) FILTER (WHERE src = dst), 0) AS self_loops",
        )
    )


def neighbour_counts(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Materialize `(id, neighbours)` for every vertex from the undirected edges in `pairs`."""
    endpoints = edge_endpoints(pairs).withColumn("neighbours", F.lit(1))
    contributions = endpoints.union(graph.mentions().selectExpr("id", "0"))
    return materialize(
        contributions.groupBy("id").agg(F.sum("neighbours").alias("neighbours"))
    )


def degrees(graph: Graph) -> DataFrame:
    """Return each vertex's in/out-degree and distinct follower, friend and mutual counts."""
    edge_counts = (
        graph.edges.selectExpr(
            "stack(2, src, dst, 0, 1, dst, src, 1, 0) AS (id, other, ins, outs)"
        )
        .union(graph.rooms.selectExpr("id", "id", "0", "0"))
        .groupBy("id", "other")
        .agg(F.sum("ins").alias("ins"), F.sum("outs").alias("outs"))
    )
    return edge_counts.groupBy("id").agg(
        F.sum("ins").alias("in_degree"),
        F.sum("outs").alias("out_degree"),
        F.expr("count_if(id <> other AND ins > 0) AS followers"),
        F.expr("count_if(id <> other AND outs > 0) AS friends"),
        F.expr("count_if(id <> other AND ins > 0 AND outs > 0) AS two_way"),
    )
