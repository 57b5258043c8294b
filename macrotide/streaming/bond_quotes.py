"""Maintain the latest quote per market, dataset, tenure and trading date as responses arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macrotide.operators.dedup import top_n_per_key
from macrotide.operators.sizing import repartition_scan
from macrotide.plans.bonds.records import QUOTE_KEY, parse_records
from macrotide.sinks.partitioning import TimePartitioning
from macrotide.sinks.snapshots import SnapshotTable
from macrotide.sources.datasets import BOND_MEASURES, build_schema
from macrotide.sources.responses import (
    extract_declared_fields,
    decode_responses,
    drop_empty_responses,
    explode_datasets,
)
from macrotide.streaming.files import (
    AVAILABLE_NOW,
    TriggerConfig,
    start,
    read_landing_stream,
)

# Stored with each quote so that a late-arriving older fetch cannot overwrite it.
_RECENCY_FIELDS = {
    "fetched_at": "timestamp_ntz",
    "response_id": "long",
    "record_no": "integer",
}
_QUOTES_SCHEMA = build_schema(
    market_id="long",
    dataset="string",
    tenure="string",
    trading_date="date",
    **_RECENCY_FIELDS,
    **dict.fromkeys(BOND_MEASURES, "double"),
)


def _table(spark: SparkSession, location: str) -> SnapshotTable:
    return SnapshotTable(
        spark, location, _QUOTES_SCHEMA, TimePartitioning("trading_date", "YEAR")
    )


def extract_quotes(responses_df: DataFrame) -> DataFrame:
    """Extract typed quotes from trading-day responses, requiring a tenure and a valid date."""
    records_df = extract_declared_fields(
        explode_datasets(drop_empty_responses(decode_responses(responses_df)))
    )
    has_valid_key = (F.col("tenure") != "") & F.col("trading_date").isNotNull()
    return parse_records(records_df).where(has_valid_key).select(*_QUOTES_SCHEMA.names)


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    return top_n_per_key(
        quotes, QUOTE_KEY, [F.desc(name) for name in _RECENCY_FIELDS]
    ).drop("place")


def start_bond_quotes(
    spark: SparkSession,
    landing: str,
    location: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each micro-batch into the affected year partitions, skipping malformed bodies."""
    table = _table(spark, location)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.includes_batch(batch_id):
            return
        quotes_df = extract_quotes(repartition_scan(batch_df, "response_id")).persist()
        try:
            table.merge(quotes_df, _get_latest_quotes, batch_id)
        finally:
            quotes_df.unpersist()

    responses_df = read_landing_stream(spark, landing, "bond_responses", trigger_config)
    return start(
        responses_df.writeStream.foreachBatch(upsert_batch), location, trigger_config
    )


def read_bond_quotes(spark: SparkSession, location: str) -> DataFrame:
    """Read the current quotes, each with its source ``response_id``."""
    return (
        _table(spark, location).read().select(*QUOTE_KEY, "response_id", *BOND_MEASURES)
    )
