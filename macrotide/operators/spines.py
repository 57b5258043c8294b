"""Daily and monthly date spines for detecting gaps in data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import truncate_to_month


def _explode_periods(
    df: DataFrame, name: str, start: Column, end: Column, unit: str
) -> DataFrame:
    periods = F.when(start <= end, F.sequence(start, end, F.expr(f"INTERVAL 1 {unit}")))
    return df.withColumn(name, F.explode(periods))


def day_spine(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one per ``day`` from start through end, or none if start > end."""
    return _explode_periods(df, "day", start, end, "DAY")


def month_spine(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one per ``month`` (as its first day) from start through end."""
    return _explode_periods(
        df, "month", truncate_to_month(start), truncate_to_month(end), "MONTH"
    )
