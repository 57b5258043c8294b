"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and the number of iterations is logarithmic in the path length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.operators.ordering import OrderedGroups
from macrotide.scratch import CheckpointSlot


def _add_group_min(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return (
        OrderedGroups.measured(df, keys, [column])
        .with_totals(least=F.min(column))
        .rows()
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    directed_edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in (("high", "low"), ("low", "high"))
    ]
    return edges_df.select(F.inline(F.array(*directed_edges)))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = _add_group_min(_symmetrize_edges(edges_df), ["node"], "other")
    larger_df = neighbours_df.where(F.col("other") > F.col("node"))
    return larger_df.select(
        F.col("other").alias("high"), F.least("node", "least").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours_df = _add_group_min(edges_df, ["high"], "low")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return neighbours_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    degrees_df = by_node.agg(
        F.min("other").alias("least"), F.count("*").alias("degree")
    )
    return degrees_df.where(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Find the connected components of an undirected edge list.

    Returns ``node`` and ``root``, the minimum node of its component, for every node that is not
    itself a root.
    """
    no_self_loops_df = df.where(F.col(src_col) != F.col(dst_col))
    endpoints = [
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ]
    checkpoint = CheckpointSlot()
    edges_df = checkpoint.replace(no_self_loops_df.select(*endpoints).distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint.replace(
            _small_star(checkpoint.replace(_large_star(edges_df)))
        )
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("root"))


def connect_by_shared_attributes(
    df: DataFrame, node_col: str, attribute_cols: Sequence[str]
) -> DataFrame:
    """Find the connected components of nodes linked by equal values in ``attribute_cols``.

    Returns ``node_col`` and ``root``, the minimum node of its component, for every node that is not
    itself a root. Nodes that share a value are linked to their minimum rather than pairwise, so a
    common value produces only one edge per node.
    """
    edges_df = _add_group_min(df, attribute_cols, node_col)
    return connected_components(edges_df, node_col, "least").withColumnRenamed(
        "node", node_col
    )
