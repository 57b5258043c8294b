"""Tests for the incremental price jobs: reruns, failure recovery and late-arriving data."""

import math
import re
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from macrotide.jobs import compaction, prices
from macrotide.jobs.compaction import compact_table
from macrotide.jobs.latest_prices import LatestPrices
from macrotide.jobs.loads import PRICE_HISTORY, load_annual_prices
from macrotide.jobs.marks import WatermarkStore
from macrotide.jobs.price_study import (
    read_inflation,
    run_price_study,
    read_stored_datasets,
)
from macrotide.plans.prices.inflation import item_price_inflation
from macrotide.sinks.partitioning import NULL_PARTITION_VALUE
from macrotide.sinks.snapshots import SnapshotStore
from macrotide.sinks.tables import Table
from macrotide.sources.datasets import PRICE_KEY
from tests.comparison import list_data_files, plan_text, collect_sorted_rows
from tests.inputs import (
    write_landing_file,
    write_mixed_date_type_files,
    make_price,
    make_raw_df,
)

NOW = datetime(2024, 5, 20, tzinfo=UTC)
WATERMARK = date(2024, 3, 10)


@pytest.fixture
def table(warehouse):
    return warehouse.ensure(PRICE_HISTORY)


@pytest.fixture
def marks(spark, tmp_path):
    store = WatermarkStore(spark, str(tmp_path / "marks"))
    rows = [("price_history", WATERMARK.isoformat()), ("other", "never")]
    store.replace(make_raw_df(spark, "load_marks", rows))
    return store


@pytest.fixture
def landing(tmp_path):
    """Create landing files without ``seq`` for March and May; April is missing."""
    landing_dir = tmp_path / "landing"
    march_rows = [
        make_price(None, "2024-03-10 00:00:00.5", 1.0),
        make_price(None, "2024-03-11 08:00:00.9", 5.0),
        make_price(None, "2024-03-11 08:00:00.1", 4.0),
        make_price(None, None, 2.0),
    ]
    may_rows = [
        make_price(None, "2024-03-11 08:00:00", 3.0),
        make_price(None, "2024-05-02 09:30", math.nan, shop=None),
        make_price(None, "2024-05-02 09:30", 6.0, shop=None),
    ]
    write_landing_file(landing_dir / "prices_2024-03.parquet", "price_feed", march_rows)
    write_landing_file(landing_dir / "prices_2024-05.parquet", "price_feed", may_rows)
    return landing_dir


EXPECTED_LOADED_ROWS = [
    (datetime(2024, 3, 11, 8), 1, 1, 5.0),
    (datetime(2024, 5, 2, 9, 30), None, 1, None),
]


def test_ingest_reads_only_files_in_range_and_advances_watermark(landing, table, marks):
    for month in ("2024-02", "2024-06"):
        # Deliberately corrupt: the load would fail if it opened a file outside the date range.
        (landing / f"prices_{month}.parquet").write_bytes(b"not parquet")
    report = prices.ingest_prices(str(landing), table, marks, NOW)
    loaded_dates = [date(2024, 3, 11), date(2024, 5, 2)]
    assert report == prices.IngestReport(
        loaded_dates[-1], 2, loaded_dates, missing_months=["2024-04"]
    )
    assert collect_sorted_rows(table.read()) == EXPECTED_LOADED_ROWS
    assert collect_sorted_rows(marks.read()) == [
        ("other", "never"),
        ("price_history", "2024-05-02"),
    ]


def test_rerun_without_new_data_writes_nothing(landing, table, marks, tmp_path):
    prices.ingest_prices(str(landing), table, marks, NOW)
    files_before = list_data_files(tmp_path)
    rerun_report = prices.ingest_prices(str(landing), table, marks, NOW)
    assert rerun_report == prices.IngestReport(date(2024, 5, 2))
    assert list_data_files(tmp_path) == files_before


def test_ingest_loads_nothing_when_watermark_is_current_local_date(
    landing, table, marks
):
    before_midnight = datetime(2024, 3, 10, 15, 59, tzinfo=UTC)
    report = prices.ingest_prices(str(landing), table, marks, before_midnight)
    assert report == prices.IngestReport(WATERMARK)


def test_ingest_without_watermark_loads_all_dated_rows(spark, landing, table, tmp_path):
    watermarks = WatermarkStore(spark, str(tmp_path / "no marks yet"))
    assert prices.ingest_prices(str(landing), table, watermarks, NOW).rows_loaded == 3
    assert watermarks.get("price_history") == date(2024, 5, 2)


def test_retry_after_failed_watermark_update_adds_no_duplicates(
    landing, table, marks, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(WatermarkStore, "set", lambda *_: 1 / 0)
        prices.ingest_prices(str(landing), table, marks, NOW)
    assert marks.get("price_history") == WATERMARK

    assert prices.ingest_prices(str(landing), table, marks, NOW).rows_loaded == 0
    assert collect_sorted_rows(table.read()) == EXPECTED_LOADED_ROWS
    assert marks.get("price_history") == date(2024, 5, 2)


def test_retry_after_partial_commit_loses_no_rows(spark, landing, table, marks):
    table.append(spark.createDataFrame(EXPECTED_LOADED_ROWS[1:], PRICE_HISTORY.schema))
    assert prices.ingest_prices(str(landing), table, marks, NOW).rows_loaded == 1
    assert collect_sorted_rows(table.read()) == EXPECTED_LOADED_ROWS


def test_late_rows_are_inserted_once_without_rewriting_existing_files(spark, table):
    arrivals = [
        ("a", make_price(1, "2024-01-05", 1.0)),
        ("a", make_price(2, "2024-02-20 10:00", 2.0)),
        ("b", make_price(3, "2024-01-05", 9.0)),
        ("b", make_price(4, "2024-02-18", 3.0)),
        ("b", make_price(5, "2024-02-18", 8.0)),
        ("b", make_price(6, "2024-02-20 09:00", 4.0)),
    ]
    feed_df = make_raw_df(
        spark, "price_feed", [row | {"source_file": name} for name, row in arrivals]
    )
    on_time_df, late_df = prices.split_by_lateness(feed_df)
    table.append(on_time_df)
    files_before = list_data_files(table.location)

    assert collect_sorted_rows(
        prices.merge_late_prices(table, late_df), "price", "days_late"
    ) == [(3.0, 2)]
    assert prices.merge_late_prices(table, late_df).isEmpty()
    assert collect_sorted_rows(table.read(), "price") == [
        (1.0,),
        (2.0,),
        (3.0,),
        (4.0,),
    ]
    changed_files = list_data_files(table.location) ^ files_before
    assert [path.parent.name for path in changed_files] == ["date_month=2024-02"]


@pytest.mark.parametrize("order", ["aba", "ba"])
def test_latest_prices_are_independent_of_batch_order(spark, tmp_path, order):
    batches = {
        "a": [
            make_price(1, "2024-01-05", 1.0),
            make_price(2, "2024-01-01", 2.0, shop=2),
        ],
        "b": [
            make_price(3, "2024-01-05", 3.0),
            make_price(4, "2024-01-02", 4.0, shop=2),
            make_price(5, "2024-01-03", 0.0, shop=2),
        ],
    }
    latest_prices = LatestPrices(spark, str(tmp_path))
    for name in order:
        latest_prices.merge(make_raw_df(spark, "price_feed", batches[name]))
    assert collect_sorted_rows(latest_prices.read(), "premise_code", "price") == [
        (1, 1.0),
        (2, 4.0),
    ]


def test_latest_prices_merge_writes_only_changed_rows(spark, tmp_path):
    latest_prices = LatestPrices(spark, str(tmp_path))
    initial_rows = [make_price(shop, "2024-01-01", 1.0, shop) for shop in range(500)]
    latest_prices.merge(make_raw_df(spark, "price_feed", initial_rows))
    files_before = list_data_files(tmp_path)
    latest_prices.merge(
        make_raw_df(
            spark,
            "price_feed",
            [*initial_rows[:39], make_price(900, "2024-01-02", 2.0)],
        )
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(tmp_path) - files_before
        )
        == 1
    )
    assert latest_prices.read().count() == 500


@pytest.mark.parametrize("step", [1, -1])
def test_loads_files_with_mixed_date_types(spark, warehouse, table, tmp_path, step):
    expected = write_mixed_date_type_files(
        tmp_path / "months", "prices_2024-0{}.parquet", step
    )
    prices.ingest_prices(
        f"{tmp_path}/months", table, WatermarkStore(spark, f"{tmp_path}/marks"), NOW
    )
    assert collect_sorted_rows(table.read(), "date", "price") == expected
    write_mixed_date_type_files(tmp_path / "years", "prices_annual_{}.parquet", step)
    load_annual_prices(warehouse, f"{tmp_path}/years")
    assert collect_sorted_rows(table.read(), "date", "price") == sorted(expected * 2)


def test_recovery_skips_existing_keys_and_processed_files(
    landing, table, marks, monkeypatch
):
    prices.ingest_prices(str(landing), table, marks, NOW)
    assert prices.ingest_missing_prices(str(landing), table, NOW.date()) == 1
    assert collect_sorted_rows(table.read()) == [
        (datetime(2024, 3, 10), 1, 1, 1.0),
        *EXPECTED_LOADED_ROWS,
    ]

    opened_files = []
    original_read = prices.read_deliveries
    monkeypatch.setattr(
        prices,
        "read_deliveries",
        lambda *args: opened_files.extend(args[2]) or original_read(*args),
    )
    assert prices.ingest_missing_prices(str(landing), table, NOW.date()) == 0
    write_landing_file(
        landing / "prices_2024-05.parquet",
        "price_feed",
        [make_price(None, "2024-01-01", 7.0)],
    )
    assert prices.ingest_missing_prices(str(landing), table, NOW.date()) == 1
    assert opened_files == ["prices_2024-05.parquet"]


def test_inflation_is_published_from_warehouse_table(spark, warehouse, tmp_path):
    annual_rows = [
        make_price(1, None, amount) | {"date": "2023-02-10"} for amount in (1.0, 4.0)
    ]
    write_landing_file(
        tmp_path / "years/prices_annual_2023.parquet", "price_archive", annual_rows
    )
    write_mixed_date_type_files(tmp_path / "months", "prices_2024-0{}.parquet")
    locations = (
        f"{tmp_path}/years",
        f"{tmp_path}/months",
        warehouse,
        f"{tmp_path}/inflation",
    )
    runs = [run_price_study(*locations, date(2024, month, 28)) for month in (1, 3, 3)]
    assert [(run.rows_backfilled, run.rows_loaded) for run in runs] == [
        (2, 1),
        (2, 2),
        (2, 0),
    ]
    assert collect_sorted_rows(read_inflation(spark, locations[-1])) == [
        (1, date(2023, 2, 1), 2, 2.5, None, None),
        (1, date(2024, 1, 1), 1, 1.0, None, None),
        (1, date(2024, 2, 1), 1, 2.0, 100.0, -20.0),
        (1, date(2024, 3, 1), 1, 3.0, 50.0, None),
    ]
    inflation_df = item_price_inflation(spark, read_stored_datasets(warehouse))
    assert collect_sorted_rows(inflation_df, "mom_pct") == [
        (None,),
        (None,),
        (50.0,),
        (100.0,),
    ]


def append_prices(table, *rows):
    records = [
        (month and datetime(2024, month, 1), 1, item, amount)
        for month, item, amount in rows
    ]
    table.append(table.spark.createDataFrame(records, PRICE_HISTORY.schema))


def test_compaction_removes_duplicates_and_skips_compact_partitions(table, monkeypatch):
    append_prices(table, (1, 1, 1.0), (2, 1, 2.0), (2, 1, None), (None, 1, 3.0))
    append_prices(table, (2, 1, 2.0), (2, 1, None), (None, 2, 3.0))
    january_files = [path for path in table.read().inputFiles() if "2024-01" in path]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotStore, "publish", lambda *_, **__: 1 / 0)
        compact_table(table, PRICE_KEY)
    assert table.read().count() == 7

    assert collect_sorted_rows(compact_table(table, PRICE_KEY)) == [
        ("2024-01", 1, 1, 0, 1, 1),
        ("2024-02", 4, 2, 1, 2, 1),
        (NULL_PARTITION_VALUE, 2, 2, 0, 2, 1),
    ]
    assert [
        path for path in table.read().inputFiles() if "2024-01" in path
    ] == january_files
    files_before = list_data_files(table.location)
    assert (
        collect_sorted_rows(compact_table(table, PRICE_KEY), "files_before")
        == [(1,)] * 3
    )
    assert list_data_files(table.location) == files_before

    append_prices(table, (2, 1, 2.0), (2, 5, 5.0))
    assert table.read_between(date(2024, 2, 1), date(2024, 2, 9)).count() == 4
    compact_table(table, PRICE_KEY)
    assert collect_sorted_rows(table.read(), "price") == [
        (None,),
        (1.0,),
        (2.0,),
        (3.0,),
        (3.0,),
        (5.0,),
    ]


def test_compaction_respects_max_rows_per_file(table):
    for _ in range(2):
        append_prices(table, *[(1, item, 1.0) for item in range(1000)])
    [(_, rows_before, rows_after, _, _, files_after)] = collect_sorted_rows(
        compact_table(table, PRICE_KEY, 400)
    )
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in list_data_files(f"{table.location}/_rewritten")
    ]
    assert (rows_before, rows_after, files_after) == (2000, 1000, 3) and max(
        row_counts
    ) <= 400


def test_each_compaction_pass_shuffles_rows_once(table, monkeypatch):
    for _ in range(2):
        append_prices(table, (1, 1, 1.0), (1, 1, 2.0), (2, 1, 0.0), (2, 1, -0.0))
    captured_dfs = []
    original_materialize = compaction.materialize
    original_rewrite = Table.rewrite
    monkeypatch.setattr(
        compaction,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(
        Table,
        "rewrite",
        lambda *args: captured_dfs.append(args[2]) or original_rewrite(*args),
    )
    stats_df = compact_table(table, PRICE_KEY)
    assert collect_sorted_rows(stats_df) == [
        ("2024-01", 4, 2, 1, 2, 1),
        ("2024-02", 4, 1, 0, 2, 1),
    ]
    before_plan, rewrite_plan, after_plan = map(plan_text, captured_dfs)
    assert rewrite_plan.count("Exchange ") == 1
    assert [
        len(re.findall("Exchange .*item_code", plan))
        for plan in (before_plan, after_plan)
    ] == [1, 1]
