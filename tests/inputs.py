"""Helpers for building raw test inputs. All values are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from macrotide import settings
from macrotide.sources.datasets import SCHEMAS

# Thresholds low enough that small tables use the plans for hot keys and large lookups.
LOW_THRESHOLD_CONF = {
    settings.MAX_GROUP_ROWS_KEY: 2,
    settings.MAX_BROADCAST_BYTES_KEY: 0,
}


def make_raw_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a raw table's schema; omitted columns are null."""
    return spark.createDataFrame(rows, SCHEMAS[table_name])


def write_landing_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of a raw table as one Parquet file."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_mixed_date_type_files(
    output_dir: Path, filename_template: str, step: int = 1
) -> list[tuple]:
    """Write four one-row monthly price files, each with a different date type.

    Returns the (date, price) pairs written.
    """
    output_dir.mkdir(exist_ok=True)
    date_types = [pa.string(), pa.date32(), pa.timestamp("us"), pa.timestamp("ns")][
        ::step
    ]
    for month, date_type in enumerate(date_types, start=1):
        dates = pa.array([date(2024, month, 15)]).cast(date_type)
        columns = {
            "date": dates,
            "premise_code": [1],
            "item_code": [1],
            "price": [float(month)],
        }
        pq.write_table(pa.table(columns), output_dir / filename_template.format(month))
    return [(datetime(2024, month, 15), float(month)) for month in range(1, 5)]


def make_price(
    seq: int | None, timestamp: str | None, price: float | None, shop: int | None = 1
) -> dict:
    """Build a price record for item 1."""
    observed_at = timestamp and datetime.fromisoformat(timestamp)
    return {
        "seq": seq,
        "date": observed_at,
        "premise_code": shop,
        "item_code": 1,
        "price": price,
    }


def make_quote(trading_date: str, close_yield: str, tenure: str = "3Y") -> dict:
    """Build a bond quote record with string values."""
    return {
        "trading_date": trading_date,
        "tenure": tenure,
        "tra_yie_close": close_yield,
    }


def make_response(
    number: int, request_date: str, market: int = 1, **datasets: list[dict]
) -> dict:
    """Build a successful bond API response; a higher ``number`` is fetched and updated later."""
    fetched_at = datetime(2025, 6, 1, number)
    return {
        "response_id": number,
        "market_id": market,
        "request_date": date.fromisoformat(request_date),
        "fetched_at": fetched_at,
        "status": 200,
        "body": json.dumps(
            {"data": datasets, "meta": {"last_updated": str(fetched_at)}}
        ),
    }
