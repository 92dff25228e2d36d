"""Connected components of a graph of any size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfeatures.session import materialize

EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """``(id, component)`` for every node of ``edges`` (``a``, ``b``); a component is named by its least node.

    Each task first joins what its own part of the edges connects.  With one
    part that is the answer.  Several parts are then joined by two alternating
    steps that hang every node's neighbours on the least of them, first the
    greater neighbours and then the smaller ones, until only stars around the
    least nodes are left.  A node with very many edges is split over tasks by
    the join.  Edges with a null end and edges from a node to itself name no link.
    """
    kind = dict(edges.dtypes)["a"]
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    tasks = 1 + edges.count() // edges_per_task
    edges = edges.coalesce(tasks).mapInArrow(_join_own_edges, f"a {kind}, b {kind}")
    before = None
    while tasks > 1:
        edges = materialize(edges)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = _hang_on_least(_pairs(edges, ("a", "b"), ("b", "a")), greater_only=True)
        edges = _hang_on_least(edges, greater_only=False)
    return _pairs(edges, ("a", "b"), ("b", "b")).toDF("id", "component").distinct()


def _join_own_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One edge from each node to the least node that the edges of this task connect it with."""
    parent: dict = {}

    def root(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = root(parent.setdefault(a, a)), root(parent.setdefault(b, b))
            parent[max(a, b)] = min(a, b)
    if parent:
        nodes = [x for x in parent if parent[x] != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, schema.field("a").type), pa.array([root(x) for x in nodes], schema.field("b").type)], ["a", "b"]
        )


def _pairs(df: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """Several rows (``a``, ``b``) of each row."""
    return df.select(F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in columns])))


def _hang_on_least(edges: DataFrame, greater_only: bool) -> DataFrame:
    """Join each neighbour ``b`` of ``a`` to the least of ``a`` and its neighbours."""
    edges = materialize(edges)
    least = materialize(edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
    linked = edges.join(least, "a")
    if greater_only:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = _pairs(linked, ("b", "m"), ("a", "m"))
    return out.where("a != b").distinct()
