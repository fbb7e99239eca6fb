"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a min
aggregation, combined map-side, followed by a join, so no task collects all of a node's neighbours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.frames import null_safe_join
from clickcast.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected ``id`` with its smallest reachable id as ``component``.

    ``input_edges`` has two id columns, in either order, and may contain duplicates. Self-loops and
    edges with a null endpoint are ignored. Iterates without limit until every component is a star.
    """
    src_col, dst_col = input_edges.columns
    valid_edges = input_edges.where(F.col(src_col) != F.col(dst_col))
    edges = materialize(
        _select_distinct_edges(
            valid_edges, F.greatest(src_col, dst_col), F.least(src_col, dst_col)
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    leaves = edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return leaves.union(edges.select("low", "low").distinct())


def _select_distinct_edges(df: DataFrame, high: Column, low: Column) -> DataFrame:
    return df.select(high.alias("high"), low.alias("low")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = null_safe_join(
        edges, _get_min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return _select_distinct_edges(joined, F.col("high"), F.coalesce("least", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = null_safe_join(edges, _get_min_neighbours(edges), ["high"], "inner")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _select_distinct_edges(joined, new_high, F.col("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("degree") > 1)).count() == 0
