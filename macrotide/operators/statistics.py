"""Exact summary statistics and correlations per group."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.operators.ordering import OrderedGroups
from macrotide.operators.sizing import is_high_cardinality
from macrotide.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def count_distinct_values(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    *aggregates: Column,
    sized_on: DataFrame | None = None,
) -> OrderedGroups:
    """Return each group's sorted distinct values with their counts in ``copies`` (0 for null).

    This makes most groups small regardless of their row count. The counts are still materialized
    and checked for skew, unless ``sized_on``, a cheap DataFrame containing at least the same values
    in ``column``, shows that the column has low cardinality.
    """
    counts_df = df.groupBy(*by, column).agg(
        F.count(column).alias("copies"), *aggregates
    )
    if sized_on is not None and not is_high_cardinality(sized_on, column):
        return OrderedGroups.bounded(counts_df, by, [column])
    return OrderedGroups.measured(materialize(counts_df), by, [column])


def add_cumulative_counts(counts: OrderedGroups, **totals: Column) -> OrderedGroups:
    """Add the cumulative count ``reached``, the group count ``n`` and any extra ``totals``."""
    return counts.running_sums(reached=F.col("copies")).with_totals(
        n=F.sum("copies"), **totals
    )


def list_distinct_values(
    df: DataFrame, column: str, order: str = "seq", by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct values, with ``position`` in order of first appearance."""
    first_seen_col = f"first_{order}"
    aggregates = [F.min(order).alias(first_seen_col), F.count("*").alias("row_count")]
    counts = count_distinct_values(df, column, by, *aggregates, sized_on=df)
    return (
        replace(counts, order=[first_seen_col]).number("position").rows().drop("copies")
    )


def describe(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    sized_on: DataFrame | None = None,
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``min``, exact quartiles and ``max``, ignoring nulls.

    Spark's ``percentile`` holds a group's values in memory and its approximate versions do not
    interpolate. Here the quartiles come from cumulative counts over :func:`count_distinct_values`,
    which can spill to disk and be split across tasks. The columns in ``also_sum`` are summed in
    the same pass.
    """
    sums = [F.sum(name).alias(name) for name in also_sum]
    return describe_value_counts(
        count_distinct_values(df, column, by, *sums, sized_on=sized_on), column, *sums
    )


def describe_value_counts(
    counts: OrderedGroups, column: str, *sums: Column
) -> DataFrame:
    """Compute :func:`describe` from each group's sorted values and their counts in ``copies``."""
    value = F.col(column)
    frequency = F.col("copies")
    n = F.col("n")
    cumulative_counts = add_cumulative_counts(counts, _sum=F.sum(value * frequency))
    mean = F.try_divide(F.col("_sum"), n)
    sum_of_squares = F.sum(frequency * (value - mean) * (value - mean))
    return cumulative_counts.aggregate(
        F.coalesce(F.max(n), F.lit(0)).alias("n"),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.max(n) - 1)).alias("std"),
        F.min(value).alias("min"),
        *[_quantile(value, q).alias(name) for name, q in QUARTILES.items()],
        F.max(value).alias("max"),
        *sums,
    )


def _quantile(value: Column, q: float) -> Column:
    """Interpolate linearly at the zero-based position ``q * (n - 1)`` of the sorted values."""
    position = q * (F.col("n") - 1)
    lower = F.min(F.when(F.col("reached") > F.floor(position), value))
    upper = F.min(F.when(F.col("reached") > F.ceil(position), value))
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`describe` on several columns, returning one row per group and ``measure``."""
    numeric_df = df.select(*by, *[F.col(name).cast("double") for name in columns])
    unpivoted_df = numeric_df.unpivot(list(by), list(columns), "measure", "value")
    return describe(unpivoted_df, "value", [*by, "measure"])


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered column pair, over the ``n`` rows that have both.

    ``r`` is null if either column is constant on those rows. One pass and one small shuffle
    compute the upper triangle, which is then mirrored.
    """
    column_pairs = [
        F.struct(
            F.lit(i).alias("i"),
            F.lit(j).alias("j"),
            F.col(columns[i]).cast("double").alias("x"),
            F.col(columns[j]).cast("double").alias("y"),
        )
        for i, j in combinations_with_replacement(range(len(columns)), 2)
    ]
    x = F.when(F.col("y").isNotNull(), F.col("x"))
    y = F.when(F.col("x").isNotNull(), F.col("y"))
    # Floating-point error can give a constant a tiny variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    upper_triangle_df = (
        df.select(*by, F.inline(F.array(*column_pairs)))
        .groupBy(*by, "i", "j")
        .agg(F.count(x).alias("n"), F.when(both_vary, r).alias("r"))
    )

    names = F.lit(list(columns))
    mirrored_pairs = F.array(
        *[
            F.struct(names[F.col(a)].alias("col_a"), names[F.col(b)].alias("col_b"))
            for a, b in (("i", "j"), ("j", "i"))
        ]
    )
    clamped_r = F.when(F.abs("r") > 1, F.signum("r")).otherwise(F.col("r"))
    return upper_triangle_df.select(
        *by, F.inline(F.array_distinct(mirrored_pairs)), "n", clamped_r.alias("r")
    )
