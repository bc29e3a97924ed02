"""Connected components of rows linked by shared values."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsieve.functions.columns import col
from formsieve.operators.groups import with_group_aggregates
from formsieve.operators.joins import inner_join, left_join
from formsieve.operators.reshape import union_by_name
from formsieve.sources.scratch import stash


def build_group_edges(
    df: DataFrame, keys: Sequence[str], node_col: str, row_id: Sequence[str]
) -> DataFrame:
    """Build one edge (``high``, ``low``) from each node to its group's smallest node, avoiding all-pairs edges."""
    with_min_node = with_group_aggregates(
        df, keys, {"low": F.min(col(node_col))}, row_id
    )
    return with_min_node.select(col(node_col).alias("high"), "low").filter(
        "high != low"
    )


def with_component(
    df: DataFrame, node_col: str, edges: Iterable[DataFrame], output_col: str
) -> DataFrame:
    """Add each row's component id: the smallest node reachable from ``node_col`` via ``edges``, including itself."""
    roots = connected_components(union_by_name(edges)).toDF("__node", output_col)
    return left_join(df, roots, {node_col: "__node"}).withColumn(
        output_col, F.coalesce(col(output_col), col(node_col))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (``high`` > ``low``) until each node points directly to the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each step halves the length of a chain.
    """
    edges = stash(edges.distinct())
    while not _has_converged(edges):
        edges = stash(_small_star(_large_star(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = left_join(edges, _min_neighbours(edges), {"low": "high"})
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = inner_join(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("max(is_high) = 1 AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
