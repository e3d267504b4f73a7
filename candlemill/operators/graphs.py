"""Resolve paths and connected components in ticker graphs with a logarithmic number of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    when,
)

from candlemill.operators.keys import union_all
from candlemill.sources.scratch import repartition_by_input_size, materialize

# Joins between materializations. Each iteration multiplies the path length by this value plus one.
_JOINS_PER_ITERATION = 4


def resolve_paths(edges: DataFrame) -> DataFrame:
    """Return the terminal node (``end``) and length (``hops``) of the path from each node.

    Expects one ``(node, target)`` edge per node. Both outputs are null if the path reaches a cycle.
    Uses pointer jumping: each unresolved path is extended by the known path from its target, so
    lengths grow geometrically. Paths resolve in order of length, so if an iteration resolves none,
    all remaining paths must lead to cycles.
    """
    is_done = col("done")
    paths = _materialize_edges(
        edges.withColumns({"hops": lit(1).cast("long"), "done": lit(False)})
    )
    while True:
        extended_paths = paths.filter(~is_done)
        for _ in range(_JOINS_PER_ITERATION):
            extended_paths = _extend_paths(extended_paths, paths)
        resolved_paths = paths.filter(is_done).withColumn("just_done", lit(False))
        paths = _materialize_edges(extended_paths.unionByName(resolved_paths))
        made_progress, all_done = paths.agg(
            bool_or("just_done"), bool_and(is_done)
        ).first()
        if all_done or not made_progress:
            break
    return paths.select(
        "node",
        when(is_done, col("target")).alias("end"),
        when(is_done, col("hops")).alias("hops"),
    )


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    extensions = known_paths.selectExpr(
        "node AS target", "struct(target, hops, done) AS onward"
    )
    return paths.join(extensions, "target", "left").selectExpr(
        "node",
        "coalesce(onward.target, target) AS target",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.done, true) AS done",
        "coalesce(onward.done, true) AND NOT done AS just_done",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its connected ``component``.

    Expects undirected ``(node, target)`` edges. The minimum nodes themselves are omitted from the
    output. Each iteration attaches every node to its minimum neighbour and contracts the resulting
    trees, which at least halves the node count every two iterations.
    """
    root_mappings = []
    edges = _canonicalize_edges(edges)
    roots = edges.toDF("node", "end").limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy("node").agg(F.min("target").alias("target"))
        roots = resolve_paths(parents).select("node", "end")
        root_mappings.append(roots)
        edges = _canonicalize_edges(
            _contract_edges(_contract_edges(edges, roots, "node"), roots, "target")
        )
    if len(root_mappings) > 1:
        roots = resolve_paths(
            union_all(root_mappings).withColumnRenamed("end", "target")
        )
    return roots.select("node", col("end").alias("component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping duplicates and self-loops."""
    endpoints = [
        greatest("node", "target").alias("node"),
        least("node", "target").alias("target"),
    ]
    return _materialize_edges(
        edges.filter(col("node") != col("target")).select(endpoints).distinct()
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(repartition_by_input_size(edges, "node", "target"))


def _contract_edges(edges: DataFrame, roots: DataFrame, endpoint_col: str) -> DataFrame:
    joined_df = edges.join(roots.toDF(endpoint_col, "root"), endpoint_col, "left")
    return joined_df.withColumn(endpoint_col, coalesce("root", endpoint_col)).drop(
        "root"
    )
