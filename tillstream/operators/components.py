"""Connected components using the alternating large-star/small-star algorithm.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration shortens paths by a
constant factor without increasing the edge count, so even long chains converge quickly. On convergence,
every component is a star rooted at its minimum node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.skew import with_group_totals
from tillstream.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, given edges (`high`, `low`) with high > low."""
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select("low").distinct().select("low", "low")
    return edges.select("high", "low").union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    directed_edges = F.array(
        F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour")),
        F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour")),
    )
    return (
        with_group_totals(
            edges.select(F.inline(directed_edges)),
            ["node"],
            "neighbour",
            F.min,
            {"least": "neighbour"},
        )
        .where(F.col("neighbour") > F.col("node"))
        .select(F.col("neighbour").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    child_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        with_group_totals(edges, ["high"], "low", F.min, {"least": "low"})
        .select(child_node.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
