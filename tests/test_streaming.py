"""Tests for streaming jobs across file arrivals, restarts and replayed micro-batches."""

import os
import re
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from macrotide import files, settings
from macrotide.jobs.loads import PRICE_HISTORY
from macrotide.jobs.prices import find_new_prices
from macrotide.streaming import recession_alerts
from macrotide.streaming.bond_quotes import read_bond_quotes, start_bond_quotes
from macrotide.streaming.files import TriggerConfig
from macrotide.streaming.price_alerts import (
    detect_price_jumps,
    read_price_alerts,
    start_price_alerts,
)
from macrotide.streaming.price_ingest import start_price_ingest
from macrotide.streaming.weekly_prices import read_weekly_prices, start_weekly_prices
from tests.comparison import plan_text, collect_sorted_rows
from tests.inputs import (
    write_landing_file,
    write_mixed_date_type_files,
    make_price,
    make_quote,
    make_response,
    make_raw_df,
)


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(landing):
    """Return a function that writes landing files with increasing modification times."""
    file_counter = count()

    def write_next_file(dataset, rows):
        file_index = next(file_counter)
        staging_path = Path(landing, f".{file_index}.parquet")
        write_landing_file(staging_path, dataset, rows)
        os.utime(
            staging_path,
            (staging_path.stat().st_atime, staging_path.stat().st_mtime + file_index),
        )
        staging_path.rename(Path(landing, f"{file_index}.parquet"))

    return write_next_file


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a function that fails a query just before or after its first commit, then restarts it."""
    original_write_note = files.write_note

    def run(start_query, fail_after_commit):
        def inject_failure(*args):
            if fail_after_commit:
                original_write_note(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "write_note", inject_failure)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.mark.parametrize(
    ("delay", "expected"),
    [(timedelta(0), [1.0, 3.0, 6.0]), (timedelta(days=3), [1.0, 3.0, 4.0, 6.0])],
)
def test_price_ingest_deduplicates_and_drops_late_rows(
    warehouse, landing, deliver, run_with_a_stop, delay, expected
):
    table = warehouse.ensure(PRICE_HISTORY)

    def start_query():
        return start_price_ingest(landing, table, delay)

    first_batch = [
        (2, "2024-01-02"),
        (1, "2024-01-02 00:00:00.5"),
        (3, "2024-01-05"),
        (9, None),
    ]
    second_batch = [(4, "2024-01-03"), (5, "2024-01-05"), (6, "2024-02-07")]
    deliver(
        "price_feed", [make_price(seq, day, float(seq)) for seq, day in first_batch]
    )
    start_query().awaitTermination()
    deliver(
        "price_feed", [make_price(seq, day, float(seq)) for seq, day in second_batch]
    )
    run_with_a_stop(start_query, fail_after_commit=False)
    start_query().awaitTermination()
    assert [
        price for (price,) in collect_sorted_rows(table.read(), "price")
    ] == expected


def test_files_without_seq_are_ordered_by_filename_or_rejected(warehouse, landing):
    table = warehouse.ensure(PRICE_HISTORY)
    for month, prices in (("2024-02", [3.0]), ("2024-01", [2.0, 1.0])):
        rows = [make_price(None, "2024-01-02", price) for price in prices]
        write_landing_file(Path(landing, f"prices_{month}.parquet"), "price_feed", rows)
    start_price_ingest(landing, table).awaitTermination()
    assert collect_sorted_rows(table.read(), "price") == [(2.0,)]

    write_landing_file(
        Path(landing, "undated.parquet"),
        "price_feed",
        [make_price(None, "2024-03-01", 4.0)],
    )
    with pytest.raises(
        StreamingQueryException, match="undated.parquet has neither seq"
    ):
        start_price_ingest(landing, table).awaitTermination()


def test_price_ingest_reads_files_with_mixed_date_types(warehouse, landing):
    table = warehouse.ensure(PRICE_HISTORY)
    expected = write_mixed_date_type_files(Path(landing), "prices [2024-0{}].parquet")
    start_price_ingest(landing, table).awaitTermination()
    assert collect_sorted_rows(table.read(), "date", "price") == expected


def test_weekly_prices_include_late_rows_and_are_idempotent_on_replay(
    spark, landing, location, deliver, run_with_a_stop
):
    premises_df = make_raw_df(
        spark, "premise_lookup", [{"premise_code": 1, "state": state} for state in "ba"]
    )
    sunday_row = make_price(1, "2023-12-31 23:59", 1.0)
    monday_row = make_price(2, "2024-01-01", 9.0, shop=None)
    deliver("price_feed", [sunday_row, monday_row])
    start_weekly_prices(landing, premises_df, location).awaitTermination()
    deliver(
        "price_feed",
        [make_price(3, "2023-12-25", 4.0), make_price(4, "2023-12-25", -1.0)],
    )
    run_with_a_stop(
        lambda: start_weekly_prices(landing, premises_df, location),
        fail_after_commit=True,
    )
    assert collect_sorted_rows(read_weekly_prices(spark, location)) == [
        (date(2023, 12, 25), "a", 1, 2, 2.5, 1.0, 4.0),
        (date(2024, 1, 1), None, 1, 1, 9.0, 9.0, 9.0),
    ]


VOLATILE_PRICES = [
    make_price(1, "2024-01-01", 10.0),
    make_price(2, "2024-01-03", 12.0),
    make_price(3, "2024-01-03", 99.0),
    make_price(4, "2024-01-02", 99.0),
    make_price(5, "2024-01-04", 6.0),
    make_price(6, "2024-01-05", 7.0),
    make_price(7, "2024-01-05", 50.0, shop=2),
]
EXPECTED_JUMPS = [(2, 10.0, 20.0), (5, 12.0, -50.0)]


def test_price_alerts_recover_from_failure_between_alert_and_state_commits(
    spark, landing, location, deliver, run_with_a_stop
):
    deliver("price_feed", VOLATILE_PRICES[:2])
    deliver("price_feed", VOLATILE_PRICES[2:])
    single_file_trigger = TriggerConfig(max_files=1)
    run_with_a_stop(
        lambda: start_price_alerts(spark, landing, location, pace=single_file_trigger),
        True,
    )
    alerts_df = read_price_alerts(spark, location)
    assert (
        collect_sorted_rows(alerts_df, "seq", "previous_price", "change_pct")
        == EXPECTED_JUMPS
    )


@pytest.mark.usefixtures("everything_is_large")
def test_price_alerts_match_when_single_batch_is_split(spark):
    batch_df = make_raw_df(spark, "price_feed", VOLATILE_PRICES).drop("source_file")
    jumps_df = detect_price_jumps(batch_df, batch_df.limit(0), 20)
    assert (
        collect_sorted_rows(jumps_df, "seq", "previous_price", "change_pct")
        == EXPECTED_JUMPS
    )


def test_bond_quotes_keep_latest_response_regardless_of_arrival_order(
    spark, landing, location, deliver, run_with_a_stop
):
    day = "2024-01-02"
    newer_response = make_response(
        5, day, government_securities=[make_quote(day, "3.1"), make_quote(day, "0")]
    )
    # Simulate an HTML error page returned as the response body.
    malformed_response = make_response(6, day) | {"body": "<html>"}
    older_quotes = [
        make_quote(day, "9"),
        make_quote("2023-12-29", "-"),
        make_quote(day, "9", " "),
        make_quote("soon", "9"),
    ]
    deliver("bond_responses", [newer_response, malformed_response])
    start_bond_quotes(spark, landing, location).awaitTermination()
    deliver(
        "bond_responses", [make_response(1, day, government_securities=older_quotes)]
    )
    run_with_a_stop(
        lambda: start_bond_quotes(spark, landing, location), fail_after_commit=False
    )
    quotes_df = read_bond_quotes(spark, location)
    assert collect_sorted_rows(
        quotes_df, "trading_date", "response_id", "tra_yie_close"
    ) == [
        (date(2023, 12, 29), 1, None),
        (date(2024, 1, 2), 5, 0.0),
    ]


def test_recession_alerts_restore_area_state_after_restart(
    spark, landing, location, deliver
):
    rates = [3.0] * 12 + [4.5, 4.5, 6.0] + [3.0] * 12 + [5.0]
    rows = [
        {
            "seq": 10 * n,
            "area_id": 1,
            "date": date(2020 + n // 12, n % 12 + 1, 1),
            "u_rate": rate,
        }
        for n, rate in enumerate(rates)
    ]
    duplicate_row = rows[13] | {"seq": 135, "u_rate": None}
    deliver("labour_force", rows[:14][::-1])
    recession_alerts.start_recession_alerts(spark, landing, location).awaitTermination()

    query = recession_alerts.start_recession_alerts(
        spark, landing, location, TriggerConfig("1 second")
    )
    deliver("labour_force", [duplicate_row, *rows[14:]])
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(
        recession_alerts.read_recession_alerts(spark, location)
    ) == [
        (1, 1, 130, date(2021, 2, 1), 0.75),
        (1, 2, 270, date(2022, 4, 1), 0.5),
    ]


@given(st.lists(st.integers(0, 20), min_size=1, max_size=30), st.randoms())
def test_chunked_prefilter_matches_single_pass(days, rng):
    expected = [seq for seq, day in enumerate(days) if day > max([3, *days[:seq]])]
    shuffled_rows = rng.sample(
        [(seq, day, np.nan, 1) for seq, day in enumerate(days)], len(days)
    )
    labour_pdf = pd.DataFrame(
        shuffled_rows, columns=["seq", "day", "u_rate", "area_id"]
    )
    chunks = [labour_pdf[start : start + 4] for start in range(0, len(days), 4)]
    prefiltered = recession_alerts._prefilter_partition(chunks)
    assert (
        list(
            recession_alerts._drop_late_and_duplicate_rows(prefiltered, last_day=3)[
                "seq"
            ]
        )
        == expected
    )


def test_batch_is_repartitioned_by_row_count_before_aggregation(
    spark, warehouse, configure
):
    configure(settings.TASK_ROWS_KEY, 2)
    rows = [
        make_price(seq, "2024-01-01", float(seq), shop=seq % 299) for seq in range(300)
    ]
    table = warehouse.ensure(PRICE_HISTORY)
    new_prices_df = find_new_prices(make_raw_df(spark, "price_feed", rows), table, None)
    _, pre_shuffle_plan = re.split(
        r"Exchange .* item_code#\d+L, 150\)", plan_text(new_prices_df)
    )
    assert "Aggregate" not in pre_shuffle_plan
    assert collect_sorted_rows(new_prices_df, "price") == [
        (float(seq),) for seq in range(299)
    ]
