"""Tests for tables, snapshots and exports: written output and state after a failure."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from macrotide import files, scratch
from macrotide.sinks import tables
from macrotide.sinks.audit import append_with_audit
from macrotide.sinks.csv import append_csv, read_csv, stage_as_csv
from macrotide.sinks.partitioning import RangePartitioning, TimePartitioning
from macrotide.sinks.snapshots import SnapshotTable
from macrotide.sinks.specs import SchemaMismatchError, TableSpec
from macrotide.sources.datasets import build_schema
from tests.comparison import list_data_files, collect_sorted_rows
from tests.odd_tables import EDGE_CASE_TEXTS

EVENTS_SCHEMA = build_schema(moment="timestamp_ntz", code="long")
MONTHLY_PARTITIONING = TimePartitioning("moment", "MONTH")
MARCH = datetime(2024, 3, 31, 23, 59, 59, 999_999)
APRIL = datetime(2024, 4, 1)


def folders(table):
    return sorted(
        {path.parent.name.partition("=")[2] for path in list_data_files(table.location)}
    )


@pytest.fixture
def events(spark):
    return lambda *rows: spark.createDataFrame(list(rows), EVENTS_SCHEMA)


@pytest.mark.parametrize(
    ("grain", "label"),
    [
        ("HOUR", "2024-03-31T23"),
        ("DAY", "2024-03-31"),
        ("MONTH", "2024-03"),
        ("YEAR", "2024"),
    ],
)
def test_date_range_read_prunes_partitions(warehouse, events, grain, label):
    table = warehouse.ensure(
        TableSpec("events", EVENTS_SCHEMA, TimePartitioning("moment", grain))
    )
    assert table.append(events((MARCH, 1), (datetime(2025, 1, 1), 2), (None, 3))) == 3
    assert label in folders(table) and len(folders(table)) == 3
    for path in list_data_files(table.location):
        if not path.parent.name.endswith(label):
            # Deliberately corrupt: the read below would fail if it opened this file.
            path.write_bytes(b"not parquet")
    assert collect_sorted_rows(
        table.read_between(date(2024, 3, 31), date(2024, 3, 31))
    ) == [(MARCH, 1)]


def test_partitioning_rejects_unsupported_grain_and_zero_interval():
    with pytest.raises(ValueError, match="WEEK"):
        TimePartitioning("moment", "WEEK")
    with pytest.raises(ValueError, match="interval"):
        RangePartitioning("code", 0)


def test_range_partitioning_floors_values_to_interval_start(warehouse, events):
    table = warehouse.ensure(
        TableSpec("events", EVENTS_SCHEMA, RangePartitioning("code", 10))
    )
    table.append(events(*[(None, code) for code in (-1, 0, 9, 10)]))
    assert folders(table) == ["-10", "0", "10"]
    assert collect_sorted_rows(table.read_between(-1, 0), "code") == [(-1,), (0,)]


def test_append_respects_max_file_rows_and_writes_no_empty_files(warehouse, events):
    table = warehouse.ensure(TableSpec("events", EVENTS_SCHEMA, MONTHLY_PARTITIONING))
    assert table.append(events()) == 0
    table.append(events(*[(MARCH, code) for code in range(20)]), max_file_rows=10)
    assert [
        pq.read_metadata(path).num_rows for path in list_data_files(table.location)
    ] == [10, 10]


def test_empty_append_to_unpartitioned_table_writes_no_files(warehouse, events):
    table = warehouse.ensure(TableSpec("events", EVENTS_SCHEMA))
    assert table.append(events()) == 0 and not list_data_files(table.location)


def test_append_resolves_columns_by_name_and_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.ensure(TableSpec("events", EVENTS_SCHEMA))
    for schema, row in (("code string", ("1",)), ("code long, extra long", (1, 2))):
        with pytest.raises(SchemaMismatchError):
            table.append(spark.createDataFrame([row], schema))
    table.append(spark.createDataFrame([(1, APRIL.date())], "code int, moment date"))
    table.append(spark.createDataFrame([(2,)], "code long"))
    assert collect_sorted_rows(table.read()) == [(None, 2), (APRIL, 1)]


def test_column_modes_are_enforced_and_descriptions_preserved(spark, warehouse):
    declaration = {
        "column_specs": [
            {
                "name": "code",
                "field_type": "INTEGER",
                "mode": "REQUIRED",
                "description": "It's 1",
            }
        ],
        "partition_type": "INTEGER",
        "partition_field": "code",
        "partition_range": "5",
    }
    warehouse.ensure(TableSpec.from_declaration("codes", declaration))
    table = warehouse.ensure(TableSpec("codes", EVENTS_SCHEMA))
    assert table.spec.to_declaration() == declaration
    with pytest.raises(Exception, match="codes.code is required"):
        table.append(spark.createDataFrame([(1,), (None,)], "code long"))
    table.append(spark.createDataFrame([(7,)], "code long"))

    table.register("default")
    assert collect_sorted_rows(spark.table("codes")) == [(7, 5)]
    columns = spark.catalog.listColumns("codes")
    column_metadata = [
        (column.name, column.description, column.isPartition) for column in columns
    ]
    assert column_metadata == [("code", "It's 1", False), ("code_range", None, True)]


def test_repeated_column_stores_arrays(spark, warehouse):
    warehouse.ensure(TableSpec("baskets", build_schema(codes=ArrayType(LongType()))))
    table = warehouse.open("baskets")
    assert table.spec.to_declaration()["column_specs"][0]["mode"] == "REPEATED"
    table.append(spark.createDataFrame([([1, 2],)], "codes array<long>"))
    assert collect_sorted_rows(table.read()) == [([1, 2],)]


def test_append_does_not_commit_task_output_from_crashed_write(warehouse, events):
    table = warehouse.ensure(TableSpec("events", EVENTS_SCHEMA))
    stale_task_dir = Path(
        table.location, "_temporary/0/task_202401010000_0001_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(pa.table({"code": [99]}), stale_task_dir / "part-00000.parquet")
    table.append(events((MARCH, 1)))
    assert collect_sorted_rows(table.read()) == [(MARCH, 1)]


def test_audit_covers_only_its_own_append(warehouse, events):
    table = warehouse.ensure(TableSpec("events", EVENTS_SCHEMA, MONTHLY_PARTITIONING))
    batches = [events((MARCH, 1)), events((MARCH, 1), (MARCH, 2), (None, 3)), events()]
    audits = [append_with_audit(table, batch, "moment") for batch in batches]
    assert [collect_sorted_rows(audit) for audit in audits] == [
        [(MARCH.date(), 1, 0, 1)],
        [(None, 1, 1, 3), (MARCH.date(), 2, 1, 3)],
        [],
    ]


def test_csv_staging_round_trip_is_lossless(spark, warehouse):
    table = warehouse.ensure(
        TableSpec("notes", build_schema(text="string", x="double", day="date"))
    )
    texts = [None, "long" * 5000, '"', '""', "\t", *EDGE_CASE_TEXTS]
    data = [(text, 0.1 + 0.2, date(1582, 10, 10)) for text in texts] + [
        (None, None, None)
    ]
    df = spark.createDataFrame(data, table.spec.schema)
    assert collect_sorted_rows(
        stage_as_csv(df.select("day", "text", "x"), table)
    ) == collect_sorted_rows(df)


def test_csv_resolves_columns_by_position_and_fails_on_malformed_row(
    warehouse, tmp_path
):
    table = warehouse.ensure(TableSpec("pairs", build_schema(a="long", b="long")))
    (tmp_path / "good.csv").write_text("b,a\n1,2\n3,\n")
    (tmp_path / "bad.csv").write_text("a,b\n5,6\n7,x\n")
    assert append_csv(table, str(tmp_path / "good.csv")) == 2
    with pytest.raises(Exception, match="bad.csv"):
        append_csv(table, str(tmp_path / "bad.csv"))
    assert collect_sorted_rows(table.read()) == [(1, 2), (3, None)]


def test_large_csv_file_is_split_into_multiple_partitions(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    (tmp_path / "large.csv").write_text("a\n" + "12345\n" * 1000)
    df = read_csv(spark, str(tmp_path), build_schema(a="long"))
    assert df.rdd.getNumPartitions() > 1 and df.count() == 1000


def highest_codes(rows):
    return rows.groupBy("moment").agg(F.max("code").alias("code"))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, events):
    table = SnapshotTable(spark, str(tmp_path), EVENTS_SCHEMA, MONTHLY_PARTITIONING)
    assert table.read().isEmpty()
    table.merge(events((MARCH, 1), (APRIL, 1), (None, 1)), highest_codes)
    previous_df = table.read()
    previous_paths = table.paths()

    table.merge(events((APRIL, 2), (None, 2)), highest_codes)
    assert collect_sorted_rows(table.read()) == [(None, 2), (MARCH, 1), (APRIL, 2)]
    assert collect_sorted_rows(previous_df, "code") == [(1,)] * 3
    assert [path[-7:] for path in table.paths() if path in previous_paths] == [
        "2024-03"
    ]
    assert table.superseded() == []

    table.replace(events((MARCH, 3)))
    assert len(table.superseded()) == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path, events, monkeypatch):
    table = SnapshotTable(spark, str(tmp_path), EVENTS_SCHEMA)
    table.append(events((MARCH, 1)), batch_id=0)
    with pytest.raises(Exception, match="while writing"):
        table.replace(
            events((APRIL, 2)).withColumn("code", F.raise_error("while writing"))
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_note", lambda *_: 1 / 0)
        table.append(events((APRIL, 2)), batch_id=1)
    assert collect_sorted_rows(table.read()) == [(MARCH, 1)]
    assert table.includes_batch(0) and not table.includes_batch(1)

    table.append(events((APRIL, 2)), batch_id=1)
    assert collect_sorted_rows(table.read()) == [(MARCH, 1), (APRIL, 2)]


def test_latest_snapshot_is_found_with_few_existence_checks(
    spark, tmp_path, monkeypatch
):
    exists_calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    for first, last in ((1, 1), (1, 2), (1, 3), (1, 2048), (1, 3000), (70, 75)):
        snapshots_dir = tmp_path / f"{first}-{last}" / "_snapshots"
        snapshots_dir.mkdir(parents=True)
        for version in range(first, last + 1):
            (snapshots_dir / f"{version:010d}.json").write_text(
                '{"folders": [], "batch_id": null}'
            )
        exists_calls.clear()
        assert (
            SnapshotTable(spark, str(snapshots_dir.parent), EVENTS_SCHEMA)
            .current()
            .number
            == last
        )
        assert len(exists_calls) <= 25


def test_appends_are_compacted_periodically(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), build_schema(id="long"))
    for batch_id in range(18):
        table.append_and_tidy(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert len(table.paths()) == 3 and collect_sorted_rows(table.read()) == [
        (n,) for n in range(18)
    ]


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.write_note(spark, path, {"writer": "é"})
    with pytest.raises(FileExistsError):
        files.write_note(spark, path, {"writer": "second"})
    assert files.read_metadata_file(spark, path) == {"writer": "é"}


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.rpartition(":")[2] in path
        for path in materialized_df.inputFiles()
    )


def test_scope_deletes_only_its_own_scratch_dirs(spark):
    before_dir = scratch.new_folder(spark, "before")
    with scratch.scope():
        scoped_dir = scratch.new_folder(spark, "inside")
    after_dir = scratch.new_folder(spark, "after")
    assert [
        files.exists(spark, path) for path in (before_dir, scoped_dir, after_dir)
    ] == [True, False, True]


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_anti_join_runs_only_on_rows_in_existing_partitions(
    warehouse, events, monkeypatch
):
    table = warehouse.ensure(TableSpec("events", EVENTS_SCHEMA, MONTHLY_PARTITIONING))
    table.append(events((MARCH, 1), (None, 1)))
    join_inputs = []
    original_join = tables.join_nulls_equal
    monkeypatch.setattr(
        tables,
        "join_nulls_equal",
        lambda *args: join_inputs.append(args[0]) or original_join(*args),
    )
    incoming_df = events((MARCH, 1), (MARCH, 2), (None, 1), (None, 2), (APRIL, 1))
    new_df = table.without_stored_keys(incoming_df, ["moment", "code"])
    assert collect_sorted_rows(new_df) == [(None, 2), (MARCH, 2), (APRIL, 1)]
    assert collect_sorted_rows(join_inputs[0]) == [
        (None, 1),
        (None, 2),
        (MARCH, 1),
        (MARCH, 2),
    ]
