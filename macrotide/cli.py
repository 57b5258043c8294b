"""Load and analyse retail prices, bond yields, fund dividends and labour statistics on Spark."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from macrotide.jobs import loads, prices
from macrotide.jobs.bond_export import export_histories, restore_histories
from macrotide.jobs.bond_refresh import BondHistory, refresh_envelopes
from macrotide.jobs.bond_study import run_bond_study
from macrotide.jobs.compaction import compact_table
from macrotide.jobs.initial_load import InitialLoadPaths, load_warehouse
from macrotide.jobs.marks import WatermarkStore
from macrotide.jobs.price_study import run_price_study, read_stored_datasets
from macrotide.jobs.setup import create_tables
from macrotide.operators.marks import to_local_date
from macrotide.plans.labour.recession import compute_signal_from_file
from macrotide.reports import REPORTS
from macrotide.session import build_session
from macrotide.sinks.csv import append_csv
from macrotide.sinks.snapshots import SnapshotStore
from macrotide.sinks.tables import Table, Warehouse
from macrotide.sources.datasets import PRICE_KEY, read_parquet
from macrotide.sources.specs import read_specs
from macrotide.streaming.bond_quotes import start_bond_quotes
from macrotide.streaming.files import TriggerConfig
from macrotide.streaming.price_alerts import start_price_alerts
from macrotide.streaming.price_ingest import start_price_ingest
from macrotide.streaming.recession_alerts import start_recession_alerts
from macrotide.streaming.weekly_prices import start_weekly_prices

_LOADERS = {
    "funds": loads.load_funds,
    "bonds": loads.load_bonds,
    "items": loads.load_items,
    "premises": loads.load_premises,
    "annual-prices": loads.load_annual_prices,
}

# Argument definitions shared by all commands. Names without leading dashes are positional.
_ARGUMENTS = {
    "report": {
        "choices": REPORTS,
        "metavar": "REPORT",
        "help": "see the command 'list'",
    },
    "kind": {"choices": _LOADERS, "help": "what the files hold"},
    "path": {"help": "a file or folder"},
    "--annual-prices": {"help": "the folder of annual price files"},
    "--bonds": {"help": "the folder of bond history envelopes"},
    "--data": {"help": "the folder of raw tables"},
    "--database": {"help": "a database of the Spark catalog"},
    "--day": {"type": date.fromisoformat, "help": "yyyy-mm-dd"},
    "--every": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--extra-fields": {
        "action": "store_true",
        "help": "also keep fields that are not declared",
    },
    "--funds": {"help": "the folder or Parquet bundle of fund envelopes"},
    "--history": {"help": "where the bond histories are stored"},
    "--items": {"help": "the product lookup file"},
    "--landing": {"help": "the folder in which Parquet files land"},
    "--marks": {"help": "where the load marks are stored"},
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks; one task reads each file",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "an ISO instant with offset; default: now",
    },
    "--output": {"help": "where the result is written"},
    "--plain": {
        "action": "store_true",
        "help": "save envelopes as *.json, not as *.json.gz",
    },
    "--premises": {"help": "the shop lookup file"},
    "--records": {"help": "bond records as Parquet"},
    "--responses": {"help": "the landed bond responses"},
    "--sources": {"help": "the bond datasets' provenance as Parquet"},
    "--specs": {
        "help": "the table declarations: a Parquet table or a folder of JSON files"
    },
    "--table": {"help": "the name of a table"},
    "--today": {
        "type": date.fromisoformat,
        "help": "yyyy-mm-dd; default: the current local day",
    },
    "--warehouse": {"help": "the folder of stored tables"},
}

CommandHandler = Callable[[SparkSession, Namespace], int | None]
_COMMANDS: dict[str, tuple[CommandHandler, Sequence[str], Sequence[str]]] = {}


def _register_command(
    name: str, *required: str, optional: Sequence[str] = ()
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = (handler, required, optional)
        return handler

    return register


def _resolve_today(options: Namespace) -> date:
    return options.today or to_local_date(datetime.now(UTC))


def _ensure_price_table(spark: SparkSession, options: Namespace) -> Table:
    return Warehouse(spark, options.warehouse).ensure(loads.PRICE_HISTORY)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _read_stored_tables(
    spark: SparkSession, options: Namespace
) -> dict[str, DataFrame]:
    tables = (
        read_stored_datasets(Warehouse(spark, options.warehouse))
        if options.warehouse
        else {}
    )
    if options.history:
        history = BondHistory(spark, options.history)
        tables |= {"bond_records": history.records(), "bond_sources": history.sources()}
    return tables


@_register_command(
    "report",
    "report",
    optional=["--data", "--warehouse", "--history", "--output", "--today"],
)
def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Run a report on a data folder or stored tables; write it to Parquet or show the first rows."""
    report = REPORTS[options.report]
    date_kwargs = (
        {"today": _resolve_today(options)}
        if "today" in inspect.signature(report).parameters
        else {}
    )
    _write_or_show(
        report(
            spark, options.data or _read_stored_tables(spark, options), **date_kwargs
        ),
        options.output,
    )


@_register_command("recession-signal", "path", optional=["--output"])
def _compute_recession_signal(spark: SparkSession, options: Namespace) -> None:
    """Compute the recession signal from one file of labour statistics."""
    _write_or_show(compute_signal_from_file(spark, options.path), options.output)


@_register_command("create-tables", "--specs", "--warehouse")
def _create_tables(spark: SparkSession, options: Namespace) -> int:
    """Create missing tables from their specs; exit with status 1 if any spec fails."""
    status_df = create_tables(
        read_specs(spark, options.specs), Warehouse(spark, options.warehouse)
    )
    statuses = status_df.orderBy("table_name").collect()
    for row in statuses:
        print(": ".join(filter(None, [row.table_name, row.status, row.problem])))
    return int(any(row.status == "failed" for row in statuses))


@_register_command(
    "initial-load", "--specs", *[f"--{kind}" for kind in _LOADERS], "--warehouse"
)
def _run_initial_load(spark: SparkSession, options: Namespace) -> None:
    """Create and populate the warehouse; rerun to resume an interrupted load."""
    input_paths = InitialLoadPaths(
        options.funds,
        options.bonds,
        options.items,
        options.premises,
        options.annual_prices,
    )
    warehouse = Warehouse(spark, options.warehouse)
    print(
        *load_warehouse(read_specs(spark, options.specs), input_paths, warehouse),
        sep="\n",
    )


@_register_command("load", "kind", "path", "--warehouse")
def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Append one input dataset to its target table."""
    print(_LOADERS[options.kind](Warehouse(spark, options.warehouse), options.path))


@_register_command(
    "append-csv", "path", "--table", "--warehouse", optional=["--multiline"]
)
def _append_csv(spark: SparkSession, options: Namespace) -> None:
    """Append CSV files with one header row to a table, matching columns by position."""
    table = Warehouse(spark, options.warehouse).open(options.table)
    print(f"{append_csv(table, options.path, options.multiline)} rows loaded")


@_register_command("register", "--table", "--warehouse", "--database")
def _register_table(spark: SparkSession, options: Namespace) -> None:
    """Register a table and its current partitions in the Spark catalog."""
    Warehouse(spark, options.warehouse).open(options.table).register(options.database)


@_register_command("set-mark", "--table", "--day", "--marks")
def _set_watermark(spark: SparkSession, options: Namespace) -> None:
    """Set a table's watermark, the start date of its next incremental load."""
    WatermarkStore(spark, options.marks).set(options.table, options.day)


@_register_command(
    "ingest-prices", "--landing", "--warehouse", "--marks", optional=["--now"]
)
def _ingest_prices(spark: SparkSession, options: Namespace) -> None:
    """Append prices that landed since the watermark, then advance the watermark."""
    table = _ensure_price_table(spark, options)
    watermarks = WatermarkStore(spark, options.marks)
    result = prices.ingest_prices(
        options.landing, table, watermarks, options.now or datetime.now(UTC)
    )
    print(
        f"{result.rows_loaded} rows of {len(result.days_loaded)} days loaded; mark {result.mark}"
    )


@_register_command(
    "recover-late-prices", "--landing", "--warehouse", optional=["--today"]
)
def _recover_late_prices(spark: SparkSession, options: Namespace) -> None:
    """Backfill late-arriving rows from the monthly files that the incremental load missed."""
    rows_added = prices.ingest_missing_prices(
        options.landing, _ensure_price_table(spark, options), _resolve_today(options)
    )
    print(f"{rows_added} rows recovered")


@_register_command("compact-prices", "--warehouse", optional=["--output"])
def _compact_prices(spark: SparkSession, options: Namespace) -> None:
    """Compact each month's small price files, deduplicate rows and reconcile row counts."""
    _write_or_show(
        compact_table(_ensure_price_table(spark, options), PRICE_KEY), options.output
    )


@_register_command(
    "price-study",
    "--annual-prices",
    "--landing",
    "--warehouse",
    "--output",
    optional=["--today"],
)
def _run_price_study(spark: SparkSession, options: Namespace) -> None:
    """Load the landed annual and monthly prices, and publish item inflation from the table."""
    warehouse = Warehouse(spark, options.warehouse)
    today = _resolve_today(options)
    print(
        run_price_study(
            options.annual_prices, options.landing, warehouse, options.output, today
        )
    )


@_register_command("import-bonds", "--records", "--sources", "--history")
def _import_bonds(spark: SparkSession, options: Namespace) -> None:
    """Initialize the stored bond histories from existing records."""
    BondHistory(spark, options.history).start_from(
        read_parquet(spark, options.records, "bond_records"),
        read_parquet(spark, options.sources, "bond_sources"),
    )


@_register_command("restore-bonds", "--bonds", "--history")
def _restore_bonds(spark: SparkSession, options: Namespace) -> None:
    """Initialize the stored bond histories from JSON envelopes, such as an export."""
    BondHistory(spark, options.history).start_from(
        *restore_histories(spark, options.bonds)
    )


@_register_command(
    "refresh-bonds", "--responses", "--history", optional=["--today", "--extra-fields"]
)
def _refresh_bonds(spark: SparkSession, options: Namespace) -> None:
    """Merge landed responses into the stored bond histories."""
    responses_df = read_parquet(spark, options.responses, "bond_responses")
    history = BondHistory(spark, options.history)
    result = history.refresh(
        responses_df, _resolve_today(options), options.extra_fields
    )
    print(f"{result.records_added} records added")


@_register_command(
    "refresh-envelopes",
    "--bonds",
    "--responses",
    optional=["--output", "--today", "--plain"],
)
def _refresh_envelopes(spark: SparkSession, options: Namespace) -> None:
    """Merge landed responses into bond histories stored as JSON envelopes."""
    responses_df = read_parquet(spark, options.responses, "bond_responses")
    result = refresh_envelopes(
        options.bonds,
        responses_df,
        _resolve_today(options),
        options.output,
        compress=not options.plain,
    )
    print(f"{result.records_added} records added")


@_register_command("compact-bonds", "--history")
def _compact_bonds(spark: SparkSession, options: Namespace) -> None:
    """Compact the small directories that daily refreshes add to the stored bond histories."""
    BondHistory(spark, options.history).compact()


@_register_command("export-bonds", "--history", "--output")
def _export_bonds(spark: SparkSession, options: Namespace) -> None:
    """Export the stored bond histories as JSON envelopes and print the output directory."""
    history = BondHistory(spark, options.history)
    print(export_histories(history.records(), history.sources(), options.output))


@_register_command("bond-study", "--history", "--output")
def _run_bond_study(spark: SparkSession, options: Namespace) -> None:
    """Write the bond study tables and print the output directory."""
    print(run_bond_study(BondHistory(spark, options.history).records(), options.output))


@_register_command("stream-prices", "--landing", "--warehouse", optional=["--every"])
def _stream_prices(spark: SparkSession, options: Namespace) -> None:
    """Ingest price files as they land."""
    table = _ensure_price_table(spark, options)
    start_price_ingest(
        options.landing, table, pace=TriggerConfig(options.every)
    ).awaitTermination()


@_register_command(
    "stream-weekly-prices", "--landing", "--premises", "--output", optional=["--every"]
)
def _stream_weekly_prices(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update weekly price statistics per state and item."""
    premises_df = read_parquet(spark, options.premises, "premise_lookup")
    trigger = TriggerConfig(options.every)
    start_weekly_prices(
        options.landing, premises_df, options.output, trigger
    ).awaitTermination()


@_register_command("stream-price-alerts", "--landing", "--output", optional=["--every"])
def _stream_price_alerts(spark: SparkSession, options: Namespace) -> None:
    """Write an alert for every price change of 20 percent or more."""
    trigger = TriggerConfig(options.every)
    start_price_alerts(
        spark, options.landing, options.output, pace=trigger
    ).awaitTermination()


@_register_command("stream-bond-quotes", "--landing", "--output", optional=["--every"])
def _stream_bond_quotes(spark: SparkSession, options: Namespace) -> None:
    """Maintain one current quote per market, dataset, tenure and day."""
    trigger = TriggerConfig(options.every)
    start_bond_quotes(
        spark, options.landing, options.output, trigger
    ).awaitTermination()


@_register_command(
    "stream-recession-alerts", "--landing", "--output", optional=["--every"]
)
def _stream_recession_alerts(spark: SparkSession, options: Namespace) -> None:
    """Write an alert whenever an area's recession signal becomes active."""
    trigger = TriggerConfig(options.every)
    start_recession_alerts(
        spark, options.landing, options.output, trigger
    ).awaitTermination()


@_register_command("superseded", "path")
def _list_superseded_snapshots(spark: SparkSession, options: Namespace) -> None:
    """List the superseded directories under a snapshot location."""
    print(*SnapshotStore(spark, options.path).superseded(), sep="\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="macrotide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the reports.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*required, *optional):
            flag_kwargs = (
                {"required": argument in required} if argument.startswith("--") else {}
            )
            subparser.add_argument(argument, **_ARGUMENTS[argument], **flag_kwargs)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, report in REPORTS.items():
            print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("macrotide").setLevel(logging.INFO)
    return options.run(build_session(), options) or 0
