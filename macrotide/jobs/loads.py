"""Bulk loads of the fund, bond, lookup and annual price files.

Loads are append-only, so rerunning one duplicates its rows. With ``skip_stored``, only rows not
already in the table are appended, which allows an interrupted load to resume.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.concurrency import map_concurrently
from macrotide.functions.dates import truncate_to_day, year_to_date
from macrotide.functions.maturity import maturity_date
from macrotide.functions.numbers import nan_to_null
from macrotide.functions.text import empty_to_null, parse_date
from macrotide.jobs.bond_export import read_history_envelopes
from macrotide.operators.rows import clean_lookup_keys, filter_by_values
from macrotide.plans.bonds.records import FIELD_PARSERS, parse_records
from macrotide.scratch import materialize
from macrotide.sinks.csv import stage_as_csv
from macrotide.sinks.partitioning import TimePartitioning
from macrotide.sinks.specs import TableSpec
from macrotide.sinks.tables import Table, Warehouse
from macrotide.sources import datasets
from macrotide.sources.datasets import ISSUES, SCHEMAS, SECURITIES, build_schema
from macrotide.sources.envelopes import (
    explode_envelope_records,
    parse_envelopes,
    read_documents,
)
from macrotide.sources.landing import ANNUAL_PRICE_PREFIX, read_by_prefix

log = logging.getLogger(__name__)


def _build_bond_spec(name: str, measures: Sequence[str]) -> TableSpec:
    schema = build_schema(
        market_id="long",
        trading_date="date",
        tenure="string",
        maturity_date="date",
        **dict.fromkeys(measures, "double"),
    )
    return TableSpec(name, schema, TimePartitioning("trading_date", "YEAR"))


# Output spec of each load, also used to create the table if the warehouse does not define it.
FUND_DIVIDENDS = TableSpec(
    "fund_dividends",
    build_schema(fund="string", year="date", dividend="double", bonus="double"),
)
BOND_TABLES = (
    _build_bond_spec(ISSUES, datasets.TRADE_MEASURES),
    _build_bond_spec(SECURITIES, datasets.BOND_MEASURES),
)
ITEM_CATALOG = TableSpec("item_catalog", SCHEMAS["item_lookup"])
PREMISE_CATALOG = TableSpec("premise_catalog", SCHEMAS["premise_lookup"])
PRICE_HISTORY = TableSpec(
    datasets.PRICE_TABLE,
    build_schema(
        date="timestamp_ntz", premise_code="long", item_code="long", price="double"
    ),
    TimePartitioning("date", "MONTH"),
)


@dataclass(frozen=True)
class LoadReport:
    """Counts of rows read, loaded, and rejected or dropped, and of unreadable files."""

    table_name: str
    rows_read: int
    rows_loaded: int
    rows_left_out: int = 0
    files_unreadable: int = 0

    def __post_init__(self) -> None:
        if self.rows_read != self.rows_loaded + self.rows_left_out:
            raise RuntimeError(f"rows are unaccounted for: {self}")


def _build_load_report(
    table: Table, rows_read: int, rows_loaded: int, **counts: int
) -> LoadReport:
    """Build and log a report. ``rows_read`` is an independent source count, to detect data loss."""
    report = LoadReport(table.spec.name, rows_read, rows_loaded, **counts)
    log.info("%s", report)
    return report


def _append_rows(table: Table, df: DataFrame, skip_stored: bool) -> int:
    """Append the rows and return their count, including any skipped as already stored."""
    if not skip_stored:
        return table.append(df)
    table.append(table.spec.conform(df).exceptAll(table.read()))
    return df.count()


def _quarantine_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, skip_stored: bool
) -> int:
    """Append rejected rows, unmodified, to the ``<name>_rejected`` table."""
    rejected_table = warehouse.ensure(
        TableSpec(f"{table.spec.name}_rejected", df.schema.toNullable())
    )
    return _append_rows(rejected_table, df, skip_stored)


def load_funds(
    warehouse: Warehouse, path: str, skip_stored: bool = False
) -> LoadReport:
    """Load all records from the fund envelope files, quarantining the names of unreadable files."""
    table = warehouse.ensure(FUND_DIVIDENDS)
    documents = read_documents(warehouse.spark, path)
    envelopes = materialize(parse_envelopes(documents, datasets.DIVIDEND_RECORD_SCHEMA))
    fund = F.regexp_replace("file_name", r"\.json\z", "").alias("fund")
    records = explode_envelope_records(envelopes, fund).drop("record_no")
    staged = stage_as_csv(
        records.withColumn("year", year_to_date(F.col("year"))), table
    )
    unreadable_files = envelopes.where(~F.col("readable")).select("file_name")
    return _build_load_report(
        table,
        envelopes.agg(F.sum(F.array_size("data"))).first()[0] or 0,
        _append_rows(table, staged, skip_stored),
        files_unreadable=_quarantine_rows(
            warehouse, table, unreadable_files, skip_stored
        ),
    )


def _invalid_field_names() -> Column:
    """Return the comma-separated names of the bond fields that are present but fail to parse."""

    def name_if_invalid(name: str) -> Column:
        raw_value = F.col(name)
        missing_values = ("", "NaN") if name in datasets.BOND_MEASURES else ("",)
        is_invalid = (
            ~raw_value.isin(*missing_values) & FIELD_PARSERS[name](raw_value).isNull()
        )
        if name == "coupon":
            is_invalid &= F.col("dataset") == SECURITIES
        return F.when(is_invalid, name)

    return F.concat_ws(",", *[name_if_invalid(name) for name in FIELD_PARSERS])


def load_bonds(
    warehouse: Warehouse, path: str, skip_stored: bool = False
) -> list[LoadReport]:
    """Parse a directory of history envelopes and load the issues and securities tables.

    A record is quarantined if any field fails to parse. Issues have no coupon, so that field is
    ignored for them. Duplicates and zero yields are kept.
    """
    histories = read_history_envelopes(warehouse.spark, path).drop("source_count")
    bond_records = histories.where(F.col("dataset").isin(ISSUES, SECURITIES))
    validated = materialize(
        bond_records.withColumn("invalid_fields", _invalid_field_names())
    )
    is_valid = F.col("invalid_fields") == ""
    derived_columns = {
        "tenure": empty_to_null(F.col("tenure")),
        "maturity_date": maturity_date(F.col("maturity_year"), F.col("maturity_month")),
    }

    def load_table(spec: TableSpec) -> LoadReport:
        table = warehouse.ensure(spec)
        records = filter_by_values(validated, dataset=spec.name)
        parsed = (
            parse_records(records.where(is_valid))
            .withColumns(derived_columns)
            .select(*spec.schema.names)
        )
        rows_loaded = _append_rows(table, stage_as_csv(parsed, table), skip_stored)
        rows_rejected = _quarantine_rows(
            warehouse, table, records.where(~is_valid), skip_stored
        )
        return _build_load_report(
            table, records.count(), rows_loaded, rows_left_out=rows_rejected
        )

    return map_concurrently(warehouse.spark, load_table, BOND_TABLES)


def load_items(
    warehouse: Warehouse, path: str, skip_stored: bool = False
) -> LoadReport:
    """Load the item lookup unchanged. A file with an incompatible schema is rejected."""
    table = warehouse.ensure(ITEM_CATALOG)
    # Read with the file's own schema so that the table can validate it against its spec.
    items = warehouse.spark.read.parquet(path)
    return _build_load_report(
        table, items.count(), _append_rows(table, items, skip_stored)
    )


def load_premises(
    warehouse: Warehouse, path: str, skip_stored: bool = False
) -> LoadReport:
    """Load the premises that have a code. The source file may store codes as floats."""
    table = warehouse.ensure(PREMISE_CATALOG)
    premises = warehouse.spark.read.parquet(path)
    rows_loaded = _append_rows(
        table, clean_lookup_keys(premises, "premise_code"), skip_stored
    )
    rows_read = premises.count()
    rows_with_code = premises.dropna(subset=["premise_code"]).count()
    return _build_load_report(
        table, rows_read, rows_loaded, rows_left_out=rows_read - rows_with_code
    )


def load_annual_prices(
    warehouse: Warehouse,
    landing: str,
    skip_stored: bool = False,
    prefix: str = ANNUAL_PRICE_PREFIX,
    keep_undated: bool = True,
) -> LoadReport:
    """Backfill prices from the annual files without deduplicating or updating the watermark.

    Rows with an invalid date are quarantined. Rows with a null date are also quarantined unless
    ``keep_undated`` is true.
    """
    table = warehouse.ensure(PRICE_HISTORY)
    raw_df = read_by_prefix(warehouse.spark, landing, prefix, SCHEMAS["price_archive"])
    parsed_date = parse_date(F.col("date"))
    is_valid = (F.col("date").isNull() & keep_undated) | parsed_date.isNotNull()
    valid_df = raw_df.where(is_valid).select(
        truncate_to_day(parsed_date).alias("date"),
        "premise_code",
        "item_code",
        nan_to_null(F.col("price")).alias("price"),
    )
    return _build_load_report(
        table,
        raw_df.count(),
        _append_rows(table, valid_df, skip_stored),
        rows_left_out=_quarantine_rows(
            warehouse, table, raw_df.where(~is_valid), skip_stored
        ),
    )
