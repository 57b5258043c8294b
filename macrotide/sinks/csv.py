"""CSV as an interchange format, with one header row and columns matched by position."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macrotide import scratch
from macrotide.sinks.parquet import MAX_FILE_ROWS
from macrotide.sinks.tables import Table

# By default Spark trims whitespace and backslash-escapes quotes; these options preserve values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multiline: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV files by column position, ignoring header names. A malformed row fails the job.

    Values containing line breaks require ``multiline``, which makes the files non-splittable.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, **options)
    return reader.csv(path, multiLine=multiline, enforceSchema=True, mode="FAILFAST")


def append_csv(table: Table, path: str, multiline: bool = False) -> int:
    """Append CSV files that match the table's column order; return the number of rows written."""
    return table.append(read_csv(table.spark, path, table.spec.schema, multiline))


def stage_as_csv(rows: DataFrame, table: Table) -> DataFrame:
    """Stage ``rows`` as CSV in the table's column order and read them back by position."""
    staging_dir = scratch.new_folder(table.spark, "csv")
    # Use a random null sentinel for each run so that real string values are not read as null.
    options = {"nullValue": f"~{uuid4().hex[:12]}", "lineSep": "\n"}
    writer = (
        table.spec.conform(rows).write.mode("append").options(**_CSV_OPTIONS, **options)
    )
    writer.option("maxRecordsPerFile", MAX_FILE_ROWS).csv(staging_dir)
    return read_csv(
        table.spark, staging_dir, table.spec.schema, multiline=True, **options
    )
