"""Test table setup and bulk loads using files on disk. The invalid values in them are synthetic."""

import json
import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from macrotide import files
from macrotide.jobs import loads
from macrotide.jobs.initial_load import InitialLoadPaths, load_warehouse
from macrotide.jobs.loads import LoadReport
from macrotide.jobs.setup import create_tables
from macrotide.sinks.specs import SchemaMismatchError
from macrotide.sources.datasets import ISSUES, SECURITIES
from tests.comparison import list_data_files, collect_sorted_rows
from tests.inputs import write_landing_file, make_quote, make_raw_df


@pytest.fixture
def inputs(tmp_path):
    def write_envelope(path, records):
        path.parent.mkdir(exist_ok=True)
        path.write_text(json.dumps({"data": records}, indent=4))

    write_envelope(
        tmp_path / "funds/steady.json",
        [{"year": 2020, "dividend": 4.5, "bonus": "none"}] * 2,
    )
    (tmp_path / "funds/cut.json").write_text('{"data": [')
    bond = make_quote("2020-01-02", "0") | {
        "maturity_month": "3",
        "maturity_year": "2023",
    }
    bonds = [
        bond,
        bond | {"coupon": "-"},
        bond | {"tot_vol": "1,250.00"},
        make_quote("", "NaN", ""),
    ]
    write_envelope(tmp_path / f"bonds/{ISSUES}.json", bonds)
    write_envelope(tmp_path / f"bonds/{SECURITIES}.json", bonds)
    pq.write_table(
        pa.table({"unit": ["", None], "item_code": [1, None]}), tmp_path / "items"
    )
    premises = {"state": [None, "a", "b"], "premise_code": [7.0, math.nan, None]}
    pq.write_table(pa.table(premises), tmp_path / "premises")
    raw_dates = ("2020-01-31", "2020-01-31", None, "", "1/2/20")
    rows = [{"date": raw_date, "price": math.nan} for raw_date in raw_dates]
    write_landing_file(
        tmp_path / "annual/prices_annual_2020.parquet", "price_archive", rows
    )
    write_landing_file(
        tmp_path / "annual/Prices_Annual_copy.parquet", "price_archive", rows
    )
    names = ("funds", "bonds", "items", "premises", "annual")
    return InitialLoadPaths(*[str(tmp_path / name) for name in names])


def make_specs_df(spark, **specs):
    rows = [
        {"file_name": f"{name}_schema.json", **spec} for name, spec in specs.items()
    ]
    return make_raw_df(spark, "table_specs", rows)


def test_unreadable_fund_files_are_reported(warehouse, inputs):
    report = loads.load_funds(warehouse, inputs.funds)
    assert report == LoadReport("fund_dividends", 2, 2, files_unreadable=1)
    loaded_rows = collect_sorted_rows(warehouse.open("fund_dividends").read())
    assert loaded_rows == [("steady", date(2020, 1, 1), 4.5, None)] * 2
    assert collect_sorted_rows(warehouse.open("fund_dividends_rejected").read()) == [
        ("cut.json",)
    ]


def test_invalid_bond_records_are_quarantined_with_reason(warehouse, inputs):
    reports = loads.load_bonds(warehouse, inputs.bonds)
    assert reports == [LoadReport(ISSUES, 4, 3, 1), LoadReport(SECURITIES, 4, 2, 2)]
    securities_df = warehouse.open(SECURITIES).scan()
    assert collect_sorted_rows(
        securities_df, "trading_date_year", "tenure", "maturity_date", "tra_yie_close"
    ) == [
        (None, None, None, None),
        ("2020", "3Y", date(2023, 3, 1), 0.0),
    ]
    rejected_df = warehouse.open(f"{SECURITIES}_rejected").read()
    assert collect_sorted_rows(rejected_df, "position", "invalid_fields") == [
        (2, "coupon"),
        (3, "tot_vol"),
    ]


def test_backfill_keeps_duplicates_and_quarantines_invalid_dates(warehouse, inputs):
    report = loads.load_annual_prices(warehouse, inputs.annual_prices)
    assert report == LoadReport("price_history", 5, 3, 2)
    loaded_rows = collect_sorted_rows(
        warehouse.open("price_history").read(), "date", "price"
    )
    assert loaded_rows == [(None, None), *[(datetime(2020, 1, 31), None)] * 2]
    assert collect_sorted_rows(
        warehouse.open("price_history_rejected").read(), "date"
    ) == [("",), ("1/2/20",)]


@pytest.mark.parametrize(
    "columns", [{"item_code": ["1"]}, {"item_code": [1], "brand": ["x"]}]
)
def test_lookup_schema_mismatch_raises_before_writing(warehouse, tmp_path, columns):
    pq.write_table(pa.table(columns), tmp_path / "items")
    with pytest.raises(SchemaMismatchError):
        loads.load_items(warehouse, str(tmp_path / "items"))
    assert not list_data_files(warehouse.location)


def test_create_tables_preserves_existing_tables_and_rows(spark, warehouse, inputs):
    loads.load_items(warehouse, inputs.items)
    specs_df = make_specs_df(
        spark, broken={}, item_catalog=loads.FUND_DIVIDENDS.to_declaration()
    )
    assert collect_sorted_rows(
        create_tables(specs_df, warehouse), "table_name", "status", "problem"
    ) == [
        ("broken", "failed", "it needs columns"),
        ("item_catalog", "exists", None),
    ]
    items_df = warehouse.open("item_catalog").read()
    assert collect_sorted_rows(items_df, "item_code", "unit") == [(None, None), (1, "")]


def test_initial_load_is_resumable_and_idempotent(
    spark, warehouse, inputs, monkeypatch
):
    yearly_partitioning = {
        "partition_type": "TIME",
        "partition_field": "year",
        "partition_range": "YEAR",
    }
    funds_spec = loads.FUND_DIVIDENDS.to_declaration() | yearly_partitioning
    specs_df = make_specs_df(spark, fund_dividends=funds_spec, item_catalog=funds_spec)
    original_write_note = files.write_note

    def fail_on_bonds_completion_marker(session, path, content):
        if path.endswith("bonds.finished.json"):
            raise InterruptedError
        original_write_note(session, path, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_note", fail_on_bonds_completion_marker)
        load_warehouse(specs_df, inputs, warehouse)

    row_counts = load_warehouse(specs_df, inputs, warehouse)
    assert row_counts == [
        ("fund_dividends", 2, 2, 0),
        (ISSUES, 4, 3, 1),
        (SECURITIES, 4, 2, 2),
        ("item_catalog", 2, 2, 0),
        ("premise_catalog", 3, 1, 2),
        ("price_history", 5, 3, 2),
    ]
    assert warehouse.open("fund_dividends").spec.partition_column == "year_year"
    files_before_rerun = list_data_files(warehouse.location)
    assert load_warehouse(specs_df, inputs, warehouse) == row_counts
    assert list_data_files(warehouse.location) == files_before_rerun


def test_load_fails_when_staging_drops_rows(warehouse, inputs, monkeypatch):
    original_stage_as_csv = loads.stage_as_csv
    monkeypatch.setattr(
        loads, "stage_as_csv", lambda *args: original_stage_as_csv(*args).limit(1)
    )
    for load, path in (
        (loads.load_funds, inputs.funds),
        (loads.load_bonds, inputs.bonds),
    ):
        with pytest.raises(RuntimeError, match="unaccounted for"):
            load(warehouse, path)
