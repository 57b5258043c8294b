"""Tests for reading source files in their published formats. Malformed files are synthetic."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from macrotide.plans.labour.recession import compute_signal_from_file
from macrotide.sources.datasets import DIVIDEND_RECORD_SCHEMA, SCHEMAS, read_dataset
from macrotide.sources.envelopes import (
    explode_envelope_records,
    parse_envelopes,
    read_documents,
)
from macrotide.sources.landing import (
    MonthlyFiles,
    find_monthly_files,
    read_deliveries,
    read_by_prefix,
)
from macrotide.sources.specs import read_specs
from tests.comparison import collect_sorted_rows

NOON = datetime(2024, 3, 1, 12)


def test_monthly_files_in_range_are_found_by_name(spark, tmp_path):
    landing_dir = str(tmp_path)
    assert find_monthly_files(
        spark, landing_dir, None, date(2024, 3, 1)
    ) == MonthlyFiles([], [])
    for month in ("2023-11", "2024-01", "2024-03", "2024-04", "2024-13"):
        (tmp_path / f"prices_{month}.parquet").touch()
    (tmp_path / "Prices_2024-02.parquet").touch()

    monthly_files = find_monthly_files(
        spark, landing_dir, date(2024, 1, 31), date(2024, 3, 1)
    )
    assert monthly_files == MonthlyFiles(
        ["prices_2024-01.parquet", "prices_2024-03.parquet"], ["2024-02"]
    )
    assert find_monthly_files(
        spark, landing_dir, None, date(2024, 1, 1)
    ).missing_months == ["2023-12"]
    with pytest.raises(FileNotFoundError):
        find_monthly_files(spark, f"{landing_dir}/mistyped", None, date(2024, 1, 1))


def test_files_without_seq_are_ordered_by_name_then_row_index(spark, tmp_path):
    for name, prices in (("p_b", [3.0, 4.0]), ("p_a", [1.0, 2.0]), ("P_c", [9.0])):
        pq.write_table(
            pa.table({"price": prices, "date": [NOON] * len(prices)}), tmp_path / name
        )
    df = read_by_prefix(spark, str(tmp_path), "p_", SCHEMAS["price_feed"])
    sorted_rows = [
        row[1:] for row in collect_sorted_rows(df, "seq", "source_file", "price")
    ]
    assert sorted_rows == [("p_a", 1.0), ("p_a", 2.0), ("p_b", 3.0), ("p_b", 4.0)]
    assert read_by_prefix(spark, str(tmp_path), "none", SCHEMAS["price_feed"]).isEmpty()


@pytest.mark.parametrize(
    ("stored", "moment", "text"),
    [
        (pa.array([NOON], pa.timestamp("ns")), NOON, "2024-03-01"),
        (pa.array([NOON], pa.timestamp("ms")), NOON, "2024-03-01"),
        (pa.array(["2024-03-01 12:00:00"]), NOON, "2024-03-01 12:00:00"),
        (pa.array([NOON.date()]), datetime(2024, 3, 1), "2024-03-01"),
    ],
)
def test_dates_are_read_from_each_supported_parquet_type(
    spark, tmp_path, stored, moment, text
):
    columns = {"date": stored, "item_code": pa.array([7], pa.int32())}
    pq.write_table(pa.table(columns), tmp_path / "f")
    feed_rows, archive_rows = (
        collect_sorted_rows(
            read_deliveries(spark, str(tmp_path), ["f"], SCHEMAS[name]),
            "date",
            "item_code",
        )
        for name in ("price_feed", "price_archive")
    )
    assert (feed_rows, archive_rows) == ([(moment, 7)], [(text, 7)])


@pytest.mark.parametrize("columns", [{"date": [20240301]}, {"day": [NOON]}])
def test_unsupported_or_missing_date_column_raises_with_file_name(
    spark, tmp_path, columns
):
    pq.write_table(pa.table(columns), tmp_path / "odd")
    pq.write_table(pa.table({"date": [NOON]}), tmp_path / "usual")
    with pytest.raises(ValueError, match="odd stores date as"):
        read_deliveries(spark, str(tmp_path), ["odd", "usual"], SCHEMAS["price_feed"])


def test_raw_table_with_missing_columns_is_rejected(spark, tmp_path):
    columns = {"date": [NOON], "premise_code": [1], "item_code": [1], "price": [1.0]}
    pq.write_table(pa.table(columns), tmp_path / "price_feed.parquet")
    with pytest.raises(ValueError, match="lacks seq, source_file"):
        read_dataset(spark, str(tmp_path), "price_feed")


def test_national_file_without_area_column_is_read_as_single_series(spark, tmp_path):
    months = [datetime(2020 + offset // 12, offset % 12 + 1, 1) for offset in range(15)]
    columns = {
        "date": pa.array(months, pa.timestamp("ns")),
        "u_rate": [3.0] * 12 + [4.5, 4.5, 6.0],
    }
    pq.write_table(pa.table(columns), tmp_path / "national.parquet")
    signal_df = compute_signal_from_file(spark, str(tmp_path / "national.parquet"))
    assert (
        collect_sorted_rows(signal_df, "recession_start") == [(date(2021, 2, 1),)] * 15
    )


def test_envelope_parsing_preserves_file_names_and_isolates_malformed_files(
    spark, tmp_path
):
    body = json.dumps(
        {"data": [{"year": 2020, "dividend": 4.5}, {"year": 2019}]}, indent=4
    )
    for name, text in (
        ("a+b é 5%.json", body),
        ("cut.json", body[:-5]),
        ("notes.txt", body),
    ):
        (tmp_path / name).write_text(text)
    envelopes_df = parse_envelopes(
        read_documents(spark, str(tmp_path)), DIVIDEND_RECORD_SCHEMA
    )
    parse_statuses = collect_sorted_rows(envelopes_df, "file_name", "readable")
    assert parse_statuses == [("a+b é 5%.json", True), ("cut.json", False)]
    assert collect_sorted_rows(explode_envelope_records(envelopes_df)) == [
        (1, 2020, 4.5, None),
        (2, 2019, None, None),
    ]


def test_specs_are_read_from_json_files(spark, tmp_path):
    column = {
        "name": "code",
        "field_type": "INTEGER",
        "mode": "NULLABLE",
        "description": None,
    }
    spec = {
        "columns": [column],
        "partitions": {"type": "INTEGER", "field": "code", "range": 100},
    }
    (tmp_path / "codes_schema.json").write_text(json.dumps(spec, indent=2))
    (tmp_path / "broken_schema.json").write_text("// not JSON")
    assert collect_sorted_rows(read_specs(spark, str(tmp_path))) == [
        ("broken_schema.json", None, None, None, None),
        ("codes_schema.json", [tuple(column.values())], "INTEGER", "code", "100"),
    ]
