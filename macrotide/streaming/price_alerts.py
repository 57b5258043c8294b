"""Alerts on sudden changes in a shop's price for an item.

Each price file updates most series, with only a few rows per series. A window over the batch plus a
table of latest prices is much faster for this than calling a Python state function per series.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macrotide.functions.numbers import percent_change, rounded
from macrotide.jobs.latest_prices import LatestPrices
from macrotide.operators.ordering import OrderedGroups
from macrotide.plans.prices.observations import SERIES_KEY, filter_valid_prices
from macrotide.sinks.snapshots import SnapshotTable
from macrotide.sources.datasets import build_schema
from macrotide.streaming.files import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_price_batch,
    start,
)

_ALERTS_SCHEMA = build_schema(
    seq="long",
    date="timestamp_ntz",
    premise_code="long",
    item_code="long",
    price="double",
    previous_date="timestamp_ntz",
    previous_price="double",
    change_pct="double",
)


def _get_alert_table(spark: SparkSession, location: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{location}/alerts", _ALERTS_SCHEMA)


def detect_price_jumps(
    batch_df: DataFrame, latest_prices_df: DataFrame, min_change_pct: float
) -> DataFrame:
    """Return the batch rows that change their series' price by at least ``min_change_pct``.

    A row qualifies only if it is dated later than every earlier arrival in its series. It is
    compared with the earlier arrival that has the latest date, with ties broken by lowest ``seq``.
    """
    valid_df = filter_valid_prices(batch_df)
    combined_df = valid_df.withColumn("fresh", F.lit(True)).unionByName(
        latest_prices_df.withColumn("fresh", F.lit(False))
    )
    recency = F.struct("date", F.bitwise_not("seq").alias("earliness"), "price")
    series = OrderedGroups.measured(
        combined_df, SERIES_KEY, ["fresh", "seq"], sized_on=valid_df
    )
    change_pct = rounded(percent_change(F.col("price") / F.col("previous.price")))
    return (
        series.max_before("previous", recency)
        .rows()
        .where(F.col("date") > F.col("previous.date"))
        .withColumns(
            {
                "previous_date": F.col("previous.date"),
                "previous_price": F.col("previous.price"),
                "change_pct": change_pct,
            }
        )
        .where(F.abs("change_pct") >= min_change_pct)
        .select(*_ALERTS_SCHEMA.names)
    )


def start_price_alerts(
    spark: SparkSession,
    landing: str,
    location: str,
    min_change_pct: float = 20.0,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write an alert for each price jump, exactly once. Files must arrive in ``seq`` order."""
    alert_table = _get_alert_table(spark, location)
    latest_prices = LatestPrices(spark, f"{location}/last_prices")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit alerts first: if the job stops between writes, a retry needs the pre-merge prices.
        if not alert_table.includes_batch(batch_id):
            jumps_df = detect_price_jumps(
                batch_df, latest_prices.of_series_in(batch_df), min_change_pct
            )
            alert_table.append_and_tidy(jumps_df, batch_id)
        if not latest_prices.includes_batch(batch_id):
            latest_prices.merge(batch_df, batch_id)

    writer = for_each_price_batch(spark, landing, pace, process_batch)
    return start(writer, location, pace)


def read_price_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Read all alerts raised so far."""
    return _get_alert_table(spark, location).read()
