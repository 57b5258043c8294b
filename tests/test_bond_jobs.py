"""Tests for the bond history refresh, export and study jobs."""

import gzip
import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from macrotide import files
from macrotide.jobs import bond_export
from macrotide.jobs.bond_export import (
    export_histories,
    read_history_envelopes,
    restore_histories,
)
from macrotide.jobs.bond_refresh import BondHistory, refresh_envelopes
from macrotide.jobs.bond_study import run_bond_study
from macrotide.jobs.sql import EXPORTED_HISTORIES
from macrotide.plans.bonds import sql
from macrotide.sinks import snapshots
from macrotide.sources.datasets import BILLS, BOND_DATASETS, SECURITIES, read_dataset
from tests.comparison import (
    assert_matches_sql,
    list_data_files,
    plan_text,
    collect_sorted_rows,
)
from tests.inputs import make_quote, make_response, make_raw_df

TODAY = date(2025, 6, 20)


@pytest.fixture
def history(spark, tmp_path):
    """Return a history where market 1 is complete up to 2023-12-29 and market 2 has no bills."""
    market_datasets = [(1, name) for name in BOND_DATASETS] + [
        (2, name) for name in BOND_DATASETS[:2]
    ]
    records = [
        {
            "seq": seq,
            "market_id": market,
            "dataset": dataset,
            **make_quote("2023-12-29", "3.5"),
        }
        for seq, (market, dataset) in enumerate(market_datasets)
    ]
    sources = [
        (SECURITIES, [("main", None, "old", "old"), ("second", None, "old", "old")])
    ]
    bond_history = BondHistory(spark, str(tmp_path / "history"))
    bond_history.start_from(
        make_raw_df(spark, "bond_records", records),
        make_raw_df(spark, "bond_sources", sources),
    )
    return bond_history


@pytest.fixture
def responses(spark):
    reformatted_quotes = [make_quote("2023-12-29", close) for close in ("3.5 ", "3.50")]
    bills = [make_quote("2024-01-03", "1")]
    rows = [
        make_response(
            1, "2023-12-28", government_securities=[make_quote("2023-12-28", "1.0")]
        ),
        make_response(2, "2023-12-29", government_securities=reformatted_quotes),
        make_response(
            4, "2024-01-02", government_securities=[make_quote("2024-01-02", "3.6")]
        ),
        make_response(
            3, "2024-01-02", government_securities=[make_quote("2024-01-02", "3.7")]
        ),
        make_response(
            5, "2024-01-03", government_securities=[], short_term_bills=bills
        ),
        make_response(
            6, "2025-06-21", government_securities=[make_quote("2025-06-21", "1.0")]
        ),
        make_response(
            7,
            "2010-01-04",
            market=2,
            government_securities=[make_quote("2010-01-04", "2.0")],
        ),
    ]
    return make_raw_df(spark, "bond_responses", rows)


def test_refresh_appends_new_records_in_order_and_is_idempotent(history, responses):
    report = history.refresh(responses, TODAY)
    assert (report.records_added, collect_sorted_rows(report.gaps)) == (4, [(2, BILLS)])
    closes = [
        close
        for _, close in collect_sorted_rows(history.records(), "seq", "tra_yie_close")
    ]
    assert closes == ["3.5"] * 5 + ["2.0", "3.50", "3.7", "3.6"]
    assert history.sources().first().data_sources == [
        ("main", None, "2025-06-20", "Data from 2006-09-29 to 2025-06-20"),
        ("second", None, "old", "old"),
    ]
    assert history.refresh(responses, TODAY).records_added == 0
    assert history.records().count() == 9


def test_compaction_preserves_records_and_reduces_file_count(history, responses):
    history.refresh(responses, TODAY)
    before_df = history.records()
    history.compact()
    assert collect_sorted_rows(history.records()) == collect_sorted_rows(before_df)
    assert len(history.records().inputFiles()) < len(before_df.inputFiles())


def test_failed_commit_preserves_previous_history(history, responses, monkeypatch):
    before = collect_sorted_rows(history.records())
    monkeypatch.setattr(files, "write_note", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        history.refresh(responses, TODAY)
    assert collect_sorted_rows(history.records()) == before


@pytest.mark.parametrize("writes", [0, 1])
def test_records_and_provenance_are_committed_atomically(
    history, responses, monkeypatch, writes
):
    before = collect_sorted_rows(history.records()), collect_sorted_rows(
        history.sources()
    )
    remaining_writes = [snapshots.write_as_dealt] * writes
    monkeypatch.setattr(
        snapshots, "write_as_dealt", lambda *args: remaining_writes.pop()(*args)
    )
    with pytest.raises(IndexError):
        history.refresh(responses, TODAY)
    assert (
        collect_sorted_rows(history.records()),
        collect_sorted_rows(history.sources()),
    ) == before


def test_refresh_prunes_year_partitions_older_than_responses(
    history, responses, tmp_path
):
    complete_market_df = responses.where("market_id = 1")
    history.refresh(complete_market_df, TODAY)
    for path in list_data_files(tmp_path):
        if path.parent.name == "day_year=2023":
            # Deliberately corrupt the file so that the refresh fails if it reads it.
            path.write_bytes(b"not parquet")
    assert history.refresh(complete_market_df, TODAY).records_added == 0


def test_extra_fields_are_preserved_across_refreshes(spark, history):
    base_quote = make_quote("2023-12-29", "3.5")
    quotes = [
        base_quote | {"b": "1", "A": ""},
        base_quote | {"A ": "", "b": "1"},
        base_quote | {"gone": None},
    ]
    responses_df = make_raw_df(
        spark,
        "bond_responses",
        [make_response(1, "2024-01-02", **{SECURITIES: quotes})],
    )
    added_counts = [
        history.refresh(responses_df, TODAY, keep).records_added
        for keep in (True, True, False)
    ]
    extras_df = history.records_with_extra_fields().dropna(subset=["extra_fields"])
    assert added_counts == [1, 0, 0] and collect_sorted_rows(
        extras_df, "extra_fields"
    ) == [([("A", ""), ("b", "1")],)]


def test_refreshed_envelopes_are_input_to_next_run(spark, tmp_path):
    existing_quotes = [
        make_quote("2024-01-02", "2"),
        make_quote("2024-01-01", "1"),
        make_quote("2024-01-02", "2"),
    ]
    for name, records in ((SECURITIES, existing_quotes), (BILLS, [])):
        envelope = {
            "data": records,
            "meta": {"data_sources": [{"name": name}, {"notes": "old"}]},
        }
        (tmp_path / f"{name}.json").write_text(json.dumps(envelope))
    payload = {SECURITIES: [make_quote("2024-01-03", "3"), existing_quotes[0]]}
    responses_df = make_raw_df(
        spark, "bond_responses", [make_response(1, "2024-01-03", market=0, **payload)]
    )
    added_counts = [
        refresh_envelopes(str(tmp_path), responses_df, TODAY).records_added
        for _ in range(2)
    ]
    records, sources = restore_histories(spark, str(tmp_path))
    assert added_counts == [1, 0]
    assert [
        close for _, close in collect_sorted_rows(records, "seq", "tra_yie_close")
    ] == ["2", "1", "3"]
    provenance = ("2025-06-20", "Data from 2006-09-29 to 2025-06-20")
    assert collect_sorted_rows(sources) == [
        (name, [(name, None, *provenance), (None, None, None, "old")])
        for name in (SECURITIES, BILLS)
    ]


def test_export_limits_file_size_and_replaces_previous_export(spark, odd_dir, tmp_path):
    records_df = read_dataset(spark, odd_dir, "bond_records")
    sources_df = read_dataset(spark, odd_dir, "bond_sources")
    export_histories(records_df, sources_df, str(tmp_path))
    export_dir = export_histories(
        records_df, sources_df, str(tmp_path), max_bytes=20_000
    )
    assert_matches_sql(
        read_history_envelopes(spark, str(tmp_path)), EXPORTED_HISTORIES, odd_dir
    )
    file_contents = [path.read_bytes() for path in Path(export_dir).glob("*.json")]
    assert max(map(len, file_contents)) < 21_000
    assert (
        sum(len(json.loads(content)["data"]) for content in file_contents)
        == records_df.count()
    )


def test_corrupt_envelope_raises_error(spark, tmp_path):
    # Simulate a truncated file.
    (tmp_path / "short_term_bills.json").write_text('{"data": [{"tenure": "3M"}, {"ten')
    with pytest.raises(Exception, match="short_term_bills.json is no JSON envelope"):
        read_history_envelopes(spark, str(tmp_path)).collect()


def test_study_writes_all_tables(spark, odd_dir, tmp_path):
    output_dir = run_bond_study(
        read_dataset(spark, odd_dir, "bond_records"), str(tmp_path)
    )
    reference_sql = {
        "tenure_series": sql.TENURE_SERIES,
        "event_window": sql.EVENT_WINDOW,
        "two_payments_left": sql.TWO_PAYMENTS_REMAINING,
        "quarterly_volume": sql.QUARTERLY_VOLUME,
        "correlations": sql.FEATURE_CORRELATIONS,
        "feature_summary": sql.FEATURE_SUMMARY,
        "maturity_yield_grid": sql.MATURITY_YIELD_GRID,
    }
    for name, statement in reference_sql.items():
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/{name}"), statement, odd_dir
        )
    for name in ("issues", "securities"):
        table = pa.concat_tables(
            map(pq.read_table, sorted(list_data_files(f"{output_dir}/{name}")))
        )
        sort_keys = [
            (column, "ascending") for column in ("trading_date", "tenure_years", "seq")
        ]
        assert table.num_rows and table["seq"] == table.sort_by(sort_keys)["seq"]


def test_compressed_envelopes_round_trip(spark, tmp_path):
    text = json.dumps(
        {"data": [make_quote("2024-01-02", str(close)) for close in range(300)]}
    )
    (tmp_path / f"{BILLS}.json.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "part-00000.json.gz").write_bytes(gzip.compress(b""))
    refresh_envelopes(str(tmp_path), make_raw_df(spark, "bond_responses", []), TODAY)
    [snapshot_dir] = snapshots.SnapshotStore(spark, str(tmp_path)).paths()
    compressed_parts = [path.read_bytes() for path in Path(snapshot_dir).glob("part-*")]
    [envelope] = map(json.loads, filter(None, map(gzip.decompress, compressed_parts)))
    assert [record["tra_yie_close"] for record in envelope["data"]] == list(
        map(str, range(300))
    )
    assert (
        envelope["meta"]["dataset"] == BILLS
        and sum(map(len, compressed_parts)) < len(text) / 5
    )


def test_restore_orders_records_without_shuffle(spark, tmp_path, monkeypatch):
    for name, market, first_position, closes in (
        ("a", 2, 1, "24"),
        ("b", 1, 3, "56"),
        ("c", 1, 1, "13"),
    ):
        meta = {"market_id": market, "dataset": BILLS, "first_position": first_position}
        data = [make_quote("2024-01-02", close) for close in closes]
        (tmp_path / f"{name}.json").write_text(json.dumps({"data": data, "meta": meta}))
    captured_dfs = []
    original_materialize = bond_export.materialize
    monkeypatch.setattr(
        bond_export,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    records_df, _ = restore_histories(spark, str(tmp_path))
    plans = [
        plan_text(df) for df in (*captured_dfs, records_df) if "tenure" in df.columns
    ]
    assert not any(" Exchange " in plan for plan in plans)
    assert (
        "".join(dict(collect_sorted_rows(records_df, "seq", "tra_yie_close")).values())
        == "123456"
    )
