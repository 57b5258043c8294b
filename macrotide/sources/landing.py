"""Read Parquet deliveries from a landing folder, selected by name so no other file is opened.

A delivery is a single Parquet file or a folder of part files with the same naming convention.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from macrotide import files
from macrotide.concurrency import map_concurrently
from macrotide.functions.dates import from_epoch_nanos, parse_timestamp
from macrotide.sources.datasets import create_local_df, build_schema

MONTHLY_PRICE_FILE_PATTERN = r"prices_((?!0000)[0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet"
ANNUAL_PRICE_PREFIX = "prices_annual"

_ROWS_PER_FILE = 2**40

# Maps each Parquet type that publishers use for ``date`` to the Spark type used to read it. Spark
# has no type for the nanosecond timestamps that pandas writes, so it reads them as longs.
_NANOS_TIMESTAMP_TYPE = "long"
_DATE_TYPES = {
    "STRING": "string",
    "DATE": "date",
    "TIMESTAMP(MILLIS,false)": "timestamp_ntz",
    "TIMESTAMP(MICROS,false)": "timestamp_ntz",
    "TIMESTAMP(NANOS,false)": _NANOS_TIMESTAMP_TYPE,
    "TIMESTAMP(MILLIS,true)": "timestamp",
    "TIMESTAMP(MICROS,true)": "timestamp",
    "TIMESTAMP(NANOS,true)": _NANOS_TIMESTAMP_TYPE,
    "int96": "timestamp",
}


@dataclass(frozen=True)
class MonthlyFiles:
    """The names of the landed monthly files, and the months (``yyyy-MM``) that are missing."""

    landed: list[str]
    missing_months: list[str]


def _list_months(start: date, end: date) -> list[str]:
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indices]


def find_monthly_files(
    spark: SparkSession,
    landing: str,
    start: date | None,
    end: date,
    pattern: str = MONTHLY_PRICE_FILE_PATTERN,
) -> MonthlyFiles:
    """Find the file for each month from ``start`` through ``end``, inclusive.

    If ``start`` is None, begin at the earliest file. ``pattern`` must capture ``yyyy-MM``.
    """
    matches = (re.fullmatch(pattern, name) for name in files.list_names(spark, landing))
    files_by_month = {match[1]: match[0] for match in matches if match}
    if start is None and not files_by_month:
        return MonthlyFiles([], [])
    expected_months = _list_months(
        start or date.fromisoformat(f"{min(files_by_month)}-01"), end
    )
    return MonthlyFiles(
        landed=[
            files_by_month[month]
            for month in expected_months
            if month in files_by_month
        ],
        missing_months=[
            month for month in expected_months if month not in files_by_month
        ],
    )


def seq_by_position(file_number: Column) -> Column:
    """Derive ``seq`` for files that lack it, ordering by file number and then by row index."""
    return file_number.cast("long") * _ROWS_PER_FILE + F.col("_metadata.row_index")


def _detect_date_type(spark: SparkSession, file_path: str) -> str:
    parquet_type = files.read_parquet_column_types(spark, file_path).get(
        "date", "nothing"
    )
    if parquet_type not in _DATE_TYPES:
        raise ValueError(
            f"{file_path} stores date as {parquet_type}, not as text, days or timestamps"
        )
    return _DATE_TYPES[parquet_type]


def _resolve_paths_with_date_types(
    spark: SparkSession, path: str
) -> list[tuple[str, str]]:
    """Return the paths to read for a delivery, each with the Spark type of its ``date`` column."""
    part_files = files.iter_data_files(spark, path)
    if (first_file := next(part_files, None)) is None:
        raise FileNotFoundError(f"{path} holds no Parquet file")
    if (date_type := _detect_date_type(spark, first_file)) != _NANOS_TIMESTAMP_TYPE:
        return [(path, date_type)]
    # Spark rejects part files of a different type except when reading longs, so check every file.
    return [
        (files.escape_glob(part), _detect_date_type(spark, part))
        for part in (first_file, *part_files)
    ]


def _cast_date_column(source_type: str, schema: StructType) -> Column:
    date_col = F.col("date")
    target_type = schema["date"].dataType
    if source_type == _NANOS_TIMESTAMP_TYPE:
        date_col = from_epoch_nanos(date_col)
    if target_type == StringType():
        return (
            date_col
            if source_type == "string"
            else date_col.cast("date").cast(target_type)
        )
    return (parse_timestamp(date_col) if source_type == "string" else date_col).cast(
        target_type
    )


def read_with_normalized_dates(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    metadata_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read Parquet deliveries with ``schema``, casting ``date`` from each file's source type.

    Uses one scan per source type. An unsupported type raises an error that names the file.
    ``metadata_columns`` are added per scan, because ``_metadata`` is unavailable after the union.
    """
    paths_by_type = defaultdict(list)
    for typed_paths in map_concurrently(
        spark, lambda path: _resolve_paths_with_date_types(spark, path), paths
    ):
        for path, source_type in typed_paths:
            paths_by_type[source_type].append(path)
    column_types = {field.name: field.dataType for field in schema}
    dfs = [
        spark.read.schema(build_schema(**column_types | {"date": source_type}))
        .parquet(*source_paths)
        .withColumns(
            {"date": _cast_date_column(source_type, schema), **(metadata_columns or {})}
        )
        for source_type, source_paths in paths_by_type.items()
    ]
    return reduce(DataFrame.union, dfs) if dfs else create_local_df(spark, [], schema)


def read_deliveries(
    spark: SparkSession, landing: str, names: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the named deliveries. ``schema`` must include ``seq`` and ``source_file``.

    Single files may omit both columns, in which case ``seq`` follows the order of ``names`` and
    then row order. A folder of part files has no inherent order and must provide its own ``seq``.
    """
    if not names:
        return create_local_df(spark, [], schema)
    paths = [files.escape_glob(f"{landing}/{name}") for name in names]
    file_name = F.col("_metadata.file_name")
    metadata_columns = {
        "seq": F.coalesce(
            "seq", seq_by_position(F.array_position(F.lit(list(names)), file_name))
        ),
        "source_file": F.coalesce("source_file", file_name),
    }
    return read_with_normalized_dates(spark, paths, schema, metadata_columns)


def read_by_prefix(
    spark: SparkSession, landing: str, prefix: str, schema: StructType
) -> DataFrame:
    """Read every delivery whose name starts with ``prefix`` (case-sensitive), in name order."""
    names = [
        name for name in files.list_names(spark, landing) if name.startswith(prefix)
    ]
    return read_deliveries(spark, landing, names, schema)
