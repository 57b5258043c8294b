"""Resumable initial load that creates and populates the declared tables."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from macrotide import files
from macrotide.jobs import loads
from macrotide.jobs.loads import LoadReport
from macrotide.jobs.setup import create_tables
from macrotide.sinks.specs import SchemaMismatchError, TableSpec
from macrotide.sinks.tables import Warehouse

log = logging.getLogger(__name__)

_DEFAULT_SPECS = {
    spec.name: spec
    for spec in (
        loads.FUND_DIVIDENDS,
        *loads.BOND_TABLES,
        loads.ITEM_CATALOG,
        loads.PREMISE_CATALOG,
        loads.PRICE_HISTORY,
    )
}


@dataclass(frozen=True)
class InitialLoadPaths:
    """Input paths for the initial load."""

    funds: str
    bonds: str
    items: str
    premises: str
    annual_prices: str


class TableReconciliation(NamedTuple):
    """Counts of a table's source rows, stored rows, and rejected or dropped rows."""

    table_name: str
    rows_read: int
    rows_loaded: int
    rows_left_out: int


def _resolve_compatible_spec(declared: TableSpec) -> TableSpec:
    """Return the declared spec, or the loader's default spec if the two are incompatible."""
    default_spec = _DEFAULT_SPECS.get(declared.name)
    if default_spec is None:
        return declared
    try:
        declared.check(default_spec.schema)
        if not all(field.nullable for field in declared.schema):
            raise SchemaMismatchError(
                f"table {declared.name}: its load may write nulls"
            )
    except SchemaMismatchError as exc:
        log.warning("%s; using the columns of its load instead", exc)
        return default_spec
    return declared


def run_once(
    warehouse: Warehouse,
    step: str,
    load: Callable[..., LoadReport | list[LoadReport]],
    path: str,
) -> list[LoadReport]:
    """Run a load unless its completion marker exists, resuming it if it was interrupted."""
    spark = warehouse.spark
    started_marker, finished_marker = (
        f"{warehouse.location}/_initial_load/{step}.{state}.json"
        for state in ("started", "finished")
    )
    if files.exists(spark, finished_marker):
        log.info("the %s were loaded by an earlier run", step)
        return [
            LoadReport(**report)
            for report in files.read_metadata_file(spark, finished_marker)["reports"]
        ]

    interrupted = files.exists(spark, started_marker)
    if not interrupted:
        files.write_note(spark, started_marker, {"source": path})
    result = load(warehouse, path, skip_stored=interrupted)
    reports = result if isinstance(result, list) else [result]
    files.write_note(
        spark, finished_marker, {"reports": [asdict(report) for report in reports]}
    )
    return reports


def _reconcile_row_counts(
    warehouse: Warehouse, report: LoadReport
) -> TableReconciliation:
    stored_count = warehouse.open(report.table_name).read().count()
    # Later loads may have appended rows, so only a shortfall is an error.
    if stored_count < report.rows_loaded:
        raise RuntimeError(
            f"{report.table_name} holds {stored_count} of {report.rows_loaded} rows"
        )
    return TableReconciliation(
        report.table_name, report.rows_read, stored_count, report.rows_left_out
    )


def load_warehouse(
    specs: DataFrame, inputs: InitialLoadPaths, warehouse: Warehouse
) -> list[TableReconciliation]:
    """Create and populate the warehouse, then reconcile row counts. Safe to rerun."""
    create_tables(specs, warehouse, amend=_resolve_compatible_spec)
    steps = (
        ("funds", loads.load_funds, inputs.funds),
        ("bonds", loads.load_bonds, inputs.bonds),
        ("items", loads.load_items, inputs.items),
        ("premises", loads.load_premises, inputs.premises),
        ("prices", loads.load_annual_prices, inputs.annual_prices),
    )
    reports = [report for step in steps for report in run_once(warehouse, *step)]
    return [_reconcile_row_counts(warehouse, report) for report in reports]
