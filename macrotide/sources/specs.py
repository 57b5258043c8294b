"""Read table specs, which are stored alongside the code that owns each table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.functions.documents import parse_document
from macrotide.sources.datasets import COLUMN_SPECS_SCHEMA, read_parquet, build_schema
from macrotide.sources.envelopes import read_documents

_PARTITIONING_SCHEMA = build_schema(type="string", field="string", range="string")


def read_specs(spark: SparkSession, path: str) -> DataFrame:
    """Read table specs into the schema of the raw table ``table_specs``.

    ``path`` is either that table, ending in ``.parquet``, or a folder of JSON files of the form
    ``{"columns": [...], "partitions": {"type": ..., "field": ..., "range": ...}}``. A malformed
    file yields a spec with no columns.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, "table_specs")
    spec = parse_document(
        F.col("body"),
        build_schema(columns=COLUMN_SPECS_SCHEMA, partitions=_PARTITIONING_SCHEMA),
    )
    parsed_df = read_documents(spark, path).withColumn("spec", spec)
    return parsed_df.select(
        "file_name",
        F.col("spec.columns").alias("column_specs"),
        *[
            F.col("spec.partitions")[name].alias(f"partition_{name}")
            for name in _PARTITIONING_SCHEMA.names
        ],
    )
