"""Trial runs that execute a job on the tables in a data directory and return its output.

Each run writes to a new scratch directory, so input data can be tested without modifying the
warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide import scratch
from macrotide.concurrency import map_concurrently
from macrotide.functions.text import parse_date
from macrotide.jobs import loads
from macrotide.jobs.bond_export import export_histories, read_history_envelopes
from macrotide.jobs.bond_refresh import BondHistory
from macrotide.jobs.bond_study import run_bond_study
from macrotide.jobs.marks import WatermarkStore, compute_source_watermarks
from macrotide.jobs.prices import merge_late_prices, split_by_lateness
from macrotide.jobs.setup import create_tables
from macrotide.settings import REPORTING_DATE
from macrotide.sinks.partitioning import RangePartitioning, TimePartitioning
from macrotide.sinks.specs import TableSpec
from macrotide.sinks.tables import Table, Warehouse
from macrotide.sources.datasets import (
    SCHEMAS,
    TRADE_MEASURES,
    dataset_path,
    create_local_df,
    read_dataset,
)
from macrotide.sources.responses import read_responses


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that lasts until the Spark application ends."""
    return Warehouse(spark, scratch.new_folder(spark, "warehouse"))


def _write_temp_table(
    name: str, df: DataFrame, partitioning: TimePartitioning | RangePartitioning
) -> Table:
    table = create_temp_warehouse(df.sparkSession).ensure(
        TableSpec(name, df.schema, partitioning)
    )
    table.append(df)
    return table


def create_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table setup twice and return each declared table's status after each run."""
    specs = read_dataset(spark, data_dir, "table_specs")
    warehouse = create_temp_warehouse(spark)
    first_run, second_run = (
        create_tables(specs, warehouse).select(F.lit(run).alias("run"), "*")
        for run in (1, 2)
    )
    return first_run.union(second_run).drop("problem")


def load_fund_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yearly dividends from the funds' JSON envelopes and return the table."""
    warehouse = create_temp_warehouse(spark)
    report = loads.load_funds(warehouse, dataset_path(data_dir, "fund_files"))
    return warehouse.open(report.table_name).read()


def load_item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item lookup file, matching columns by name, and return the table."""
    warehouse = create_temp_warehouse(spark)
    report = loads.load_items(warehouse, dataset_path(data_dir, "item_lookup"))
    return warehouse.open(report.table_name).read()


def load_premise_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the premise lookup file, dropping rows with a null code, and return the table."""
    warehouse = create_temp_warehouse(spark)
    report = loads.load_premises(warehouse, dataset_path(data_dir, "premise_lookup"))
    return warehouse.open(report.table_name).read()


def refresh_bond_history(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Merge the landed API responses into the bond histories and return the records."""
    history = BondHistory(spark, scratch.new_folder(spark, "history"))
    history.start_from(
        read_dataset(spark, data_dir, "bond_records"),
        read_dataset(spark, data_dir, "bond_sources"),
    )
    history.refresh(read_responses(spark, data_dir), today)
    return history.records().drop("seq")


def evolve_bond_history(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Refresh the bond histories and explode undeclared response fields into one row each."""
    history = BondHistory(spark, scratch.new_folder(spark, "history"))
    empty_sources = create_local_df(spark, [], SCHEMAS["bond_sources"])
    history.start_from(read_dataset(spark, data_dir, "bond_records"), empty_sources)
    history.refresh(read_responses(spark, data_dir), today, keep_extra_fields=True)
    exploded = history.records_with_extra_fields().select(
        "*", F.inline_outer("extra_fields")
    )
    return exploded.drop("seq", "extra_fields")


def analyse_bond_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bond study and return the cleaned investment issues with their maturity features."""
    records = read_dataset(spark, data_dir, "bond_records")
    output_dir = run_bond_study(records, scratch.new_folder(spark, "study"))
    return spark.read.parquet(f"{output_dir}/issues").select(
        "seq",
        "market_id",
        "trading_date",
        "tenure",
        *TRADE_MEASURES,
        "tenure_years",
        "issued_date",
        "remaining_annual_payments",
        "remaining_months",
    )


def export_bond_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bond histories to JSON envelopes and read them back."""
    export_dir = scratch.new_folder(spark, "export")
    export_histories(
        read_dataset(spark, data_dir, "bond_records"),
        read_dataset(spark, data_dir, "bond_sources"),
        export_dir,
    )
    return read_history_envelopes(spark, export_dir)


def advance_load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each source's latest date and return the stored watermarks."""
    store = WatermarkStore(spark, scratch.new_folder(spark, "marks"))
    store.replace(read_dataset(spark, data_dir, "load_marks"))
    sources = ("price_feed", "bond_records", "labour_force")
    store.upsert(
        compute_source_watermarks(
            *[read_dataset(spark, data_dir, name) for name in sources]
        )
    )
    return store.read()


def recover_late_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving prices into a table of on-time prices and return the inserted rows."""
    table = create_temp_warehouse(spark).ensure(loads.PRICE_HISTORY)
    on_time, late = split_by_lateness(read_dataset(spark, data_dir, "price_feed"))
    table.append(on_time)
    return merge_late_prices(table, late)


def write_time_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition prices by month and bond records by year, and return per-partition statistics."""

    def summarize_partitions(table: Table) -> DataFrame:
        day = F.col(table.spec.partitioning.field).cast("date")
        period = F.col(table.spec.partition_column).alias("period")
        return (
            table.scan()
            .groupBy(F.lit(table.spec.name).alias("table_name"), period)
            .agg(
                F.count("*").alias("row_count"),
                F.min(day).alias("first_day"),
                F.max(day).alias("last_day"),
            )
        )

    feed = read_dataset(spark, data_dir, "price_feed")
    records = read_dataset(spark, data_dir, "bond_records")
    dated_records = records.withColumn("day", parse_date(F.col("trading_date")))
    write_args = [
        ("price_feed", feed, TimePartitioning("date", "MONTH")),
        ("bond_records", dated_records, TimePartitioning("day", "YEAR")),
    ]
    prices, bonds = map_concurrently(
        spark, lambda args: _write_temp_table(*args), write_args
    )
    return summarize_partitions(prices).unionByName(summarize_partitions(bonds))


def write_range_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition prices into ranges of 100 item codes and return per-partition statistics."""
    feed = read_dataset(spark, data_dir, "price_feed")
    table = _write_temp_table("price_feed", feed, RangePartitioning("item_code", 100))
    return (
        table.scan()
        .groupBy(F.col(table.spec.partition_column).alias("range_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("item_code").alias("item_count"),
            F.min("item_code").alias("min_code"),
            F.max("item_code").alias("max_code"),
        )
    )
