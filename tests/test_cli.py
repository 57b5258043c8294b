"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from macrotide.cli import main
from macrotide.jobs.loads import FUND_DIVIDENDS
from macrotide.reports import REPORTS
from macrotide.sources.datasets import dataset_path
from tests.comparison import list_data_files, collect_sorted_rows
from tests.inputs import write_landing_file, make_price


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0, **flags):
        options = [
            f"--{name.replace('_', '-')}={value}" for name, value in flags.items()
        ]
        assert main([*map(str, args), *options]) == status
        return capsys.readouterr().out

    return run_cli


def test_list_prints_every_report_with_description(run):
    lines = run("list").splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(REPORTS)
    assert all(line.endswith(".") for line in lines)


def test_report_writes_output_for_requested_date(spark, run, sample_dir, tmp_path):
    run(
        "report",
        "price_months_due",
        data=sample_dir,
        today="2024-04-01",
        output=tmp_path / "due",
    )
    output_df = spark.read.parquet(str(tmp_path / "due"))
    assert collect_sorted_rows(output_df, "month") == [("2024-03",), ("2024-04",)]


def test_create_tables_exits_nonzero_on_invalid_specs(run, sample_dir, tmp_path):
    specs_path, items_path = (
        dataset_path(sample_dir, name) for name in ("table_specs", "item_lookup")
    )
    statuses = run("create-tables", specs=specs_path, warehouse=tmp_path, status=1)
    assert "item_catalog: successful" in statuses
    assert "rows_loaded=" in run("load", "items", items_path, warehouse=tmp_path)


def test_price_commands_ingest_and_recover_late_arriving_rows(run, tmp_path):
    paths = {"landing": tmp_path / "landing", "warehouse": tmp_path / "warehouse"}
    watermark_dir = tmp_path / "marks"
    write_landing_file(
        paths["landing"] / "prices_2024-01.parquet",
        "price_feed",
        [make_price(1, "2024-01-20", 1.0)],
    )
    second_batch = [make_price(2, "2024-01-05", 2.0), make_price(3, "2024-02-01", 3.0)]
    write_landing_file(
        paths["landing"] / "prices_2024-02.parquet", "price_feed", second_batch
    )

    run("set-mark", table="price_history", day="2024-01-10", marks=watermark_dir)
    ingest_output = run(
        "ingest-prices", **paths, marks=watermark_dir, now="2024-02-10T00:00+08:00"
    )
    assert ingest_output == "2 rows of 2 days loaded; mark 2024-02-01\n"
    assert (
        run("recover-late-prices", **paths, today="2024-02-10") == "1 rows recovered\n"
    )
    assert "2024-01" in run("compact-prices", warehouse=paths["warehouse"])
    assert "|100.0" in run(
        "report", "item_price_inflation", warehouse=paths["warehouse"]
    )
    study_output = run(
        "price-study",
        **paths,
        annual_prices=paths["landing"],
        output=tmp_path / "study",
    )
    assert "rows_loaded=0" in study_output
    assert len(run("superseded", watermark_dir).splitlines()) == 1

    run("stream-price-alerts", landing=paths["landing"], output=tmp_path / "alerts")
    assert list_data_files(tmp_path / "alerts/alerts")


def test_bond_commands_run_from_import_to_typed_tables(run, sample_dir, tmp_path):
    history_dir = tmp_path / "history"
    records_path, sources_path, responses_path = (
        dataset_path(sample_dir, f"bond_{name}")
        for name in ("records", "sources", "responses")
    )
    run("import-bonds", records=records_path, sources=sources_path, history=history_dir)
    assert (
        int(
            run("refresh-bonds", responses=responses_path, history=history_dir).split()[
                0
            ]
        )
        > 0
    )
    run("compact-bonds", history=history_dir)
    run("export-bonds", history=history_dir, output=tmp_path / "export")
    run("load", "bonds", tmp_path / "export", warehouse=tmp_path / "warehouse")
    assert list_data_files(
        tmp_path / "warehouse/government_securities/trading_date_year=2024"
    )
    assert "added" in run(
        "refresh-envelopes", bonds=tmp_path / "export", responses=responses_path
    )
    history_dir = tmp_path / "restored"
    run("restore-bonds", bonds=tmp_path / "export", history=history_dir)
    assert "3Y" in run("report", "tenures_first_seen", history=history_dir)
    study_dir = run(
        "bond-study", history=history_dir, output=tmp_path / "study"
    ).strip()
    assert list_data_files(f"{study_dir}/quarterly_volume")


def test_recession_signal_prints_result_for_single_file(run, sample_dir):
    assert "recession_start" in run(
        "recession-signal", dataset_path(sample_dir, "labour_force")
    )


def test_appended_csv_rows_are_readable_from_registered_table(
    spark, run, warehouse, tmp_path
):
    warehouse.ensure(FUND_DIVIDENDS)
    table_flags = {
        "table": FUND_DIVIDENDS.name,
        "warehouse": f"file://{warehouse.location}",
    }
    (tmp_path / "more.csv").write_text("a,b,c,d\nsteady,2020-01-01,4.5,\n")
    assert run("append-csv", tmp_path / "more.csv", **table_flags) == "1 rows loaded\n"
    run("register", **table_flags, database="default")
    assert collect_sorted_rows(
        spark.table(FUND_DIVIDENDS.name), "fund", "dividend"
    ) == [("steady", 4.5)]


@pytest.mark.parametrize(
    ("command", "dataset", "target"),
    [
        ("stream-prices", "price_feed", "warehouse"),
        ("stream-weekly-prices", "price_feed", "output"),
        ("stream-bond-quotes", "bond_responses", "output"),
        ("stream-recession-alerts", "labour_force", "output"),
    ],
)
def test_stream_processes_available_data_and_terminates(
    run, sample_dir, tmp_path, command, dataset, target
):
    flags = {"landing": f"{dataset_path(sample_dir, dataset)}*", target: tmp_path}
    if command == "stream-weekly-prices":
        flags["premises"] = dataset_path(sample_dir, "premise_lookup")
    run(command, **flags)
    assert list_data_files(tmp_path)
