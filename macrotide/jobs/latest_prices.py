"""Maintain the latest price per premise and item, at a cost proportional to batch size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide import scratch
from macrotide.operators.dedup import top_n_per_key
from macrotide.operators.joins import join_lookup
from macrotide.plans.prices.observations import SERIES_KEY, filter_valid_prices
from macrotide.sinks.snapshots import SnapshotTable
from macrotide.sources.datasets import build_schema

_PRICE_SCHEMA = build_schema(
    premise_code="long",
    item_code="long",
    seq="long",
    date="timestamp_ntz",
    price="double",
)


def _get_latest_records(rows: DataFrame, *tie_breakers: str) -> DataFrame:
    return top_n_per_key(rows, SERIES_KEY, [F.desc("date"), "seq", *tie_breakers]).drop(
        "place"
    )


class LatestPrices:
    """A price changelog. Batches append only their updates; compaction drops superseded rows."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._log = SnapshotTable(spark, location, _PRICE_SCHEMA)

    def read(self) -> DataFrame:
        """Return the latest valid price per series, breaking date ties by earliest arrival."""
        return _get_latest_records(self._log.read())

    def of_series_in(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`read`, but only for the series in ``rows``. No other series is shuffled."""
        series_keys = rows.select(*SERIES_KEY).distinct()
        return _get_latest_records(
            join_lookup(self._log.read(), series_keys, SERIES_KEY, "semi")
        )

    def includes_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has already been merged."""
        return self._log.includes_batch(batch_id)

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Atomically upsert a batch of the price feed. Late rows and replays write nothing."""
        with scratch.scope():
            incoming = scratch.materialize(
                _get_latest_records(filter_valid_prices(batch))
            )
            existing = self.of_series_in(incoming).withColumn("offered", F.lit(False))
            combined = existing.unionByName(incoming.withColumn("offered", F.lit(True)))
            updates = (
                _get_latest_records(combined, "offered")
                .where("offered")
                .drop("offered")
            )
            self._log.append_and_tidy(updates, batch_id, _get_latest_records)
