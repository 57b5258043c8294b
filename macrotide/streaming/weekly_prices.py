"""Weekly price statistics per state and item, updated incrementally as price files arrive.

Rows can be arbitrarily late, so no watermark could ever evict a streaming aggregation's state.
The stored table serves as the state instead: each batch's aggregates are merged into the affected
year partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macrotide.functions.numbers import is_positive
from macrotide.operators.joins import join_lookup
from macrotide.plans.prices.observations import dedup_lookup
from macrotide.sinks.partitioning import TimePartitioning
from macrotide.sinks.snapshots import SnapshotTable
from macrotide.sources.datasets import build_schema
from macrotide.streaming.files import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_price_batch,
    start,
)

_GROUP_KEY = ("week_start", "state", "item_code")
_AGGREGATES_SCHEMA = build_schema(
    week_start="date",
    state="string",
    item_code="long",
    n="long",
    total="double",
    min_price="double",
    max_price="double",
)


def _table(spark: SparkSession, location: str) -> SnapshotTable:
    return SnapshotTable(
        spark, location, _AGGREGATES_SCHEMA, TimePartitioning("week_start", "YEAR")
    )


def _merge_aggregates(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*_GROUP_KEY).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def start_weekly_prices(
    landing_dir: str,
    premises_df: DataFrame,
    location: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that aggregates valid prices, including duplicates, by Monday-to-Sunday week.

    Premises with no known state are grouped together.
    """
    spark = premises_df.sparkSession
    table = _table(spark, location)
    state_lookup_df = dedup_lookup(premises_df, "premise_code", "state")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.includes_batch(batch_id):
            return
        price = F.col("price")
        valid_df = batch_df.dropna(subset=["date", "item_code"]).where(
            is_positive(price)
        )
        partial_aggregates_df = join_lookup(
            valid_df, state_lookup_df, ["premise_code"]
        ).select(
            F.trunc(F.col("date").cast("date"), "week").alias("week_start"),
            "state",
            "item_code",
            F.lit(1).alias("n"),
            *[price.alias(name) for name in ("total", "min_price", "max_price")],
        )
        table.merge(partial_aggregates_df, _merge_aggregates, batch_id)

    writer = for_each_price_batch(spark, landing_dir, pace, merge_batch)
    return start(writer, location, pace)


def read_weekly_prices(spark: SparkSession, location: str) -> DataFrame:
    """Read the current count and the mean, min and max price per week, state and item."""
    mean_price = (F.col("total") / F.col("n")).alias("mean_price")
    return (
        _table(spark, location)
        .read()
        .select(*_GROUP_KEY, "n", mean_price, "min_price", "max_price")
    )
