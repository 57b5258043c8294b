"""JSON envelope files: ``{"data": [record, ...], "meta": {"data_sources": [...]}}``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from macrotide.functions.documents import parse_document
from macrotide.operators.sizing import repartition_scan
from macrotide.sources.datasets import DATA_SOURCES_SCHEMA, read_parquet, build_schema


def read_documents(
    spark: SparkSession, path: str, pattern: str = "*.json"
) -> DataFrame:
    """Read the ``file_name`` and full multi-line ``body`` of each JSON file at ``path``.

    ``path`` is either a folder of files matching ``pattern`` or a ``.parquet`` dataset with those
    two columns, which is more efficient for large numbers of small files.
    """
    if path.rstrip("/").endswith(".parquet"):
        return repartition_scan(read_parquet(spark, path, "fund_files"), "file_name")
    text_df = spark.read.text(path, wholetext=True, pathGlobFilter=pattern)
    # Spark reports the name URI-encoded. Escape plus signs so they are not decoded as spaces.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return text_df.select(file_name.alias("file_name"), F.col("value").alias("body"))


def parse_envelopes(
    documents_df: DataFrame, record_schema: StructType, **meta_fields: str
) -> DataFrame:
    """Parse each file into a row of ``file_name``, a ``readable`` flag, ``data`` and ``meta``.

    ``record_schema`` is the element schema of ``data``. ``meta_fields`` gives the types of any
    ``meta`` fields other than ``data_sources``.
    """
    meta_schema = build_schema(data_sources=DATA_SOURCES_SCHEMA, **meta_fields)
    envelope = parse_document(
        F.col("body"), build_schema(data=ArrayType(record_schema), meta=meta_schema)
    )
    # Use explode so Spark cannot inline the projection into later filters and re-parse the body.
    parsed_df = documents_df.select(
        "file_name", F.explode(F.array(envelope)).alias("envelope")
    )
    return parsed_df.select(
        "file_name", F.col("envelope").isNotNull().alias("readable"), "envelope.*"
    )


def _explode_with_position(
    df: DataFrame,
    array_col: Column,
    position_name: str,
    keep_cols: Sequence[str | Column],
) -> DataFrame:
    selected_df = df.select(*keep_cols, array_col.alias("_list"))
    exploded_df = selected_df.select(
        "*", F.posexplode("_list").alias("_index", "_element")
    )
    return exploded_df.select(
        *selected_df.columns[:-1],
        (F.col("_index") + 1).alias(position_name),
        "_element.*"
    )


def explode_envelope_records(
    envelopes_df: DataFrame, *keep_cols: str | Column
) -> DataFrame:
    """Explode ``data`` into rows of ``keep_cols``, a 1-based ``record_no`` and record fields."""
    return _explode_with_position(envelopes_df, F.col("data"), "record_no", keep_cols)


def explode_sources(
    df: DataFrame, sources: Column, *keep_cols: str | Column
) -> DataFrame:
    """Explode ``sources`` into rows of ``keep_cols``, a 1-based ``source_no`` and source fields."""
    return _explode_with_position(df, sources, "source_no", keep_cols)
