"""Streaming ingestion of price files."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macrotide.jobs.prices import find_new_prices
from macrotide.sinks.snapshots import SnapshotTable
from macrotide.sinks.tables import Table
from macrotide.sources.datasets import build_schema
from macrotide.streaming.files import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_price_batch,
    start,
)


def start_price_ingest(
    landing_dir: str,
    table: Table,
    watermark_delay: timedelta = timedelta(0),
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that appends the first row to arrive for each price key and drops late rows.

    A row is late unless its date is after the watermark: the maximum date of all earlier batches
    minus ``watermark_delay``.

    Spark's ``dropDuplicates`` would keep an arbitrary row per key and hold every key of a batch
    in state. Here the only state is one date, and rows are deduplicated against the target table.
    """
    watermark_table = SnapshotTable(
        table.spark, f"{table.location}/_watermark", build_schema(date="timestamp_ntz")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if watermark_table.includes_batch(batch_id):
            return
        max_date = watermark_table.read().agg(F.max("date")).first()[0]
        table.append(
            find_new_prices(batch_df, table, max_date and max_date - watermark_delay)
        )
        recent_df = table.read_since("date", max_date)
        watermark_table.replace(recent_df.agg(F.max("date").alias("date")), batch_id)

    writer = for_each_price_batch(table.spark, landing_dir, pace, append_batch)
    return start(writer, table.location, pace)
