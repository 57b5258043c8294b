"""Row filters and strict type casts. None of these triggers a shuffle."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from macrotide.functions.text import parse_date, parse_integer, parse_number

_PARSERS = {"date": parse_date, "integer": parse_integer, "number": parse_number}


def _is_missing(name: str, dtype: str) -> Column:
    raw_value = F.col(name)
    return (
        raw_value.isNull() | (raw_value == "NaN")
        if dtype == "number"
        else raw_value.isNull()
    )


def _is_invalid(name: str, dtype: str) -> Column:
    return ~_is_missing(name, dtype) & _PARSERS[dtype](F.col(name)).isNull()


def is_castable(column_types: Mapping[str, str]) -> Column:
    """Return whether :func:`cast_columns` can cast all of a row's listed columns."""
    return reduce(
        and_, [~_is_invalid(name, dtype) for name, dtype in column_types.items()]
    )


def find_cast_failures(
    df: DataFrame, column_types: Mapping[str, str], id_column: str
) -> DataFrame:
    """Return ``field``, ``value`` and ``expected`` for each value :func:`cast_columns` rejects."""
    failures = [
        F.when(
            _is_invalid(name, dtype),
            F.struct(
                F.lit(name).alias("field"),
                F.col(name).alias("value"),
                F.lit(dtype).alias("expected"),
            ),
        )
        for name, dtype in column_types.items()
    ]
    return df.select(id_column, F.inline(F.array(*failures))).where(
        F.col("field").isNotNull()
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``date``, ``integer`` or ``number``; invalid values fail the job.

    Nulls are preserved, and ``NaN`` in a ``number`` column becomes null.
    """

    def strict_cast(name: str, dtype: str) -> Column:
        error_message = F.format_string(
            "%s is no %s: '%s'", F.lit(name), F.lit(dtype), name
        )
        parsed = _PARSERS[dtype](F.col(name))
        return F.coalesce(
            parsed, F.when(~_is_missing(name, dtype), F.raise_error(error_message))
        )

    return df.withColumns(
        {name: strict_cast(name, dtype) for name, dtype in column_types.items()}
    )


def clean_lookup_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null or NaN, and cast a floating-point key to a 64-bit integer.

    Tools without a nullable integer type write codes as floats. A fractional key fails the
    job, since truncating it would merge distinct keys.
    """
    non_null_df = df.dropna(subset=[key])
    if not isinstance(df.schema[key].dataType, FractionalType):
        return non_null_df
    long_key = F.col(key).try_cast("long")
    error_message = F.format_string("%s is no whole number: %s", F.lit(key), key)
    validated_key = F.when(long_key == F.col(key), long_key).otherwise(
        F.raise_error(error_message)
    )
    return non_null_df.withColumn(key, validated_key)


def filter_by_values(df: DataFrame, **values: object) -> DataFrame:
    """Return the rows in which each named column equals the given value."""
    for name, value in values.items():
        df = df.where(F.col(name) == value)
    return df


def is_after_watermark(timestamp: Column, watermark: date | datetime | None) -> Column:
    """Return whether a timestamp, truncated to seconds, is later than the watermark.

    A date watermark means midnight on that date. Without a watermark, every non-null timestamp
    passes. The predicate is a simple lower bound, so Spark pushes it down to the Parquet reader.
    """
    if watermark is None:
        return timestamp.isNotNull()
    cutoff = datetime.fromisoformat(watermark.isoformat()).replace(microsecond=0)
    return timestamp >= F.lit(str(cutoff)).cast("timestamp_ntz") + F.expr(
        "INTERVAL 1 SECOND"
    )


def filter_after_watermark(
    df: DataFrame, column: str, watermark: date | datetime | None
) -> DataFrame:
    """Return the new rows for an incremental load; see :func:`is_after_watermark`."""
    return df.where(is_after_watermark(F.col(column), watermark))


def event_window(
    df: DataFrame, column: str, event_date: date, days: int = 7
) -> DataFrame:
    """Keep rows within ``days`` of ``event_date``, inclusive, and add their ``day_offset``."""
    delta = timedelta(days=days)
    filtered_df = df.where(
        F.col(column).between(event_date - delta, event_date + delta)
    )
    return filtered_df.withColumn("day_offset", F.datediff(column, F.lit(event_date)))
