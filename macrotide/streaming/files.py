"""Helpers for streaming files from a landing folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from macrotide import files, scratch
from macrotide.sources.datasets import SCHEMAS
from macrotide.sources.landing import read_with_normalized_dates, seq_by_position

# The schema of Spark's ``binaryFile`` source.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class TriggerConfig:
    """The trigger interval, such as ``"1 minute"``, and the maximum files per micro-batch.

    Without an interval, the query processes all available files and then stops.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()


def _create_stream_reader(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", trigger_config.max_files)
        if trigger_config.max_files
        else reader
    )


def _resolve_seq() -> Column:
    file_name = F.col("_metadata.file_name")
    file_date = F.regexp_substr(
        file_name, F.lit("[0-9]{4}-[0-9]{2}(-[0-9]{2})?")
    ).try_cast("date")
    missing_seq_error = F.raise_error(
        F.format_string("%s has neither seq nor a date in its name", file_name)
    )
    return F.coalesce("seq", seq_by_position(F.unix_date(file_date)), missing_seq_error)


def read_landing_stream(
    spark: SparkSession, landing: str, dataset: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream Parquet files recursively from a landing folder, using a raw table's schema.

    Files missing the table's ``seq`` column are ordered by the ``yyyy-MM`` or ``yyyy-MM-dd`` in
    their names. A file with neither fails the stream, because its rows cannot be ordered.
    """
    df = (
        _create_stream_reader(spark, trigger_config)
        .schema(SCHEMAS[dataset])
        .parquet(landing)
    )
    return df.withColumn("seq", _resolve_seq()) if "seq" in df.columns else df


def for_each_price_batch(
    spark: SparkSession,
    landing: str,
    trigger_config: TriggerConfig,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that applies ``batch_fn`` to each batch of price files.

    A stream has a single schema but the files' ``date`` types vary, so unlike
    :func:`read_landing_stream` this streams only file paths. Scratch tables are scoped to a batch.
    """

    def process_batch(paths_df: DataFrame, batch_id: int) -> None:
        paths = [files.escape_glob(row.path) for row in paths_df.collect()]
        with scratch.scope():
            feed_df = read_with_normalized_dates(
                spark, paths, SCHEMAS["price_feed"], {"seq": _resolve_seq()}
            )
            batch_fn(feed_df, batch_id)

    files_df = (
        _create_stream_reader(spark, trigger_config)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(landing)
    )
    return files_df.select("path").writeStream.foreachBatch(process_batch)


def start(
    writer: DataStreamWriter, location: str, trigger_config: TriggerConfig
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointing under its output location."""
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{location}/_checkpoint")
        .trigger(**trigger_options)
        .start()
    )
