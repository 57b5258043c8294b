"""Histograms that include empty bins. Bins are left-closed; the last also includes its upper edge."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.numbers import is_finite, rounded
from macrotide.operators.statistics import count_distinct_values


def histogram(
    df: DataFrame, column: str, bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's finite values in equal-width bins between its minimum and maximum.

    The range of a constant group is widened by 0.5 on each side.
    """
    value = F.col(column)
    low = F.col("_low")
    high = F.col("_high")
    margin = F.when(low == high, 0.5).otherwise(0.0)
    unclipped_bin = F.floor(rounded(F.try_divide(bins * (value - low), high - low)))

    def assign_bins(values_df: DataFrame) -> DataFrame:
        widened_df = values_df.withColumns(
            {"_low": low - margin, "_high": high + margin}
        )
        return widened_df.withColumn("_bin", F.least(unclipped_bin, F.lit(bins - 1)))

    bin_counts = [
        F.sum(F.when(F.col("_bin") == index, F.col("copies")).otherwise(0))
        for index in range(bins)
    ]
    binned_df = (
        count_distinct_values(df.where(is_finite(value)), column, by)
        .with_totals(_low=F.min(value), _high=F.max(value))
        .transform(assign_bins)
        .aggregate(F.array(*bin_counts).alias("_counts"), per=[low, high])
        .select("*", F.posexplode("_counts").alias("bin", "n"))
    )

    def bin_edge(index: Column) -> Column:
        return rounded(low + index * (high - low) / bins)

    bin_index = F.col("bin")
    return binned_df.select(
        *by,
        bin_index,
        bin_edge(bin_index).alias("bin_from"),
        bin_edge(bin_index + 1).alias("bin_to"),
        "n",
    )


def _bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based bin index of a value, or null if it is outside the edges."""
    inner_edges_passed = sum(
        ((value >= edge).cast("int") for edge in edges[1:-1]), F.lit(0)
    )
    return F.when(value.between(edges[0], edges[-1]), inner_edges_passed)


def histogram_2d(
    df: DataFrame,
    x_col: str,
    y_col: str,
    x_edges: Sequence[float],
    y_edges: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count each group's rows on a grid whose cells start at ``x_from`` and ``y_from``.

    Rows outside the grid or with a missing value are not counted.
    """
    cell_index = _bin_index(F.col(x_col), x_edges) * (len(y_edges) - 1) + _bin_index(
        F.col(y_col), y_edges
    )
    cell_counts_df = df.groupBy(
        *by, F.coalesce(cell_index, F.lit(-1)).alias("_cell")
    ).count()
    grids_df = cell_counts_df.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("_cell", "count"))).alias("_counts")
    )
    x_lower_edges, y_lower_edges = zip(*product(x_edges[:-1], y_edges[:-1]))
    cells_df = grids_df.select(
        "*", F.posexplode(F.lit(list(x_lower_edges))).alias("_cell", "x_from")
    )
    return cells_df.select(
        *by,
        "x_from",
        F.lit(list(y_lower_edges))[F.col("_cell")].alias("y_from"),
        F.coalesce(F.try_element_at("_counts", "_cell"), F.lit(0)).alias("n"),
    )
