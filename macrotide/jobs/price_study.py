"""Load landed price files into the price table and publish inflation figures from it."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.functions.dates import format_period
from macrotide.jobs import loads
from macrotide.jobs.initial_load import run_once
from macrotide.jobs.prices import ingest_missing_prices
from macrotide.plans.prices.inflation import add_price_changes
from macrotide.plans.prices.observations import compute_stored_monthly_medians
from macrotide.sinks.snapshots import SnapshotTable
from macrotide.sinks.tables import FILE_COLUMN, ROW_COLUMN, Warehouse
from macrotide.sources.datasets import build_schema

_INFLATION_SCHEMA = build_schema(
    item_code="long",
    month="date",
    observations="long",
    **dict.fromkeys(("median_price", "mom_pct", "yoy_pct"), "double"),
)


@dataclass(frozen=True)
class PriceStudyReport:
    """Row counts for the backfill (whenever it ran) and for this run's incremental load."""

    rows_backfilled: int
    rows_loaded: int


def read_stored_datasets(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read stored prices and catalogs as raw tables that reports can use instead of a data folder.

    Stored rows have no arrival order, so ``seq`` is derived from each row's file and position.
    Which backfilled duplicate counts as the first is arbitrary, but consistent across reports.
    """
    catalog_specs = {
        "item_lookup": loads.ITEM_CATALOG,
        "premise_lookup": loads.PREMISE_CATALOG,
    }
    tables = {
        name: warehouse.open(spec.name).read()
        for name, spec in catalog_specs.items()
        if warehouse.has(spec.name)
    }
    if warehouse.has(loads.PRICE_HISTORY.name):
        stored_prices = warehouse.open(loads.PRICE_HISTORY.name).read_with_files()
        month = format_period(F.col("date"), "MONTH")
        tables["price_feed"] = stored_prices.withColumns(
            {
                "seq": F.xxhash64(FILE_COLUMN, ROW_COLUMN),
                "source_file": F.format_string("prices_%s.parquet", month),
            }
        )
    return tables


def read_inflation(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest inflation table published at ``location``."""
    return SnapshotTable(spark, location, _INFLATION_SCHEMA).read()


def run_price_study(
    annual_dir: str, monthly_dir: str, warehouse: Warehouse, location: str, today: date
) -> PriceStudyReport:
    """Update the price table from two landing directories and publish item-level inflation.

    Files in ``annual_dir`` are backfilled once. Files in ``monthly_dir`` are loaded through
    ``today``, including late rows. Progress is tracked in the warehouse, so the job is idempotent.
    """
    backfill = partial(loads.load_annual_prices, keep_undated=False)
    [backfill_report] = run_once(warehouse, "prices", backfill, annual_dir)
    table = warehouse.open(backfill_report.table_name)
    rows_loaded = ingest_missing_prices(monthly_dir, table, today, keep_undated=True)
    inflation = add_price_changes(compute_stored_monthly_medians(table.read()))
    SnapshotTable(warehouse.spark, location, _INFLATION_SCHEMA).replace(inflation)
    return PriceStudyReport(backfill_report.rows_loaded, rows_loaded)
