"""Run the bond study end to end, from raw histories to a directory of result tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.concurrency import map_concurrently
from macrotide.plans.bonds import study
from macrotide.plans.bonds.records import get_trades, add_maturity_features
from macrotide.scratch import materialize
from macrotide.sinks.parquet import write_as_dealt
from macrotide.sinks.snapshots import SnapshotStore
from macrotide.sources.datasets import ISSUES, SECURITIES


def build_study_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Build all result tables, keyed by name. The raw records are parsed once and reused."""
    trades = materialize(add_maturity_features(get_trades(records, ISSUES, SECURITIES)))
    issues, securities = (
        trades.where(F.col("dataset") == name) for name in (ISSUES, SECURITIES)
    )
    trading_order = [F.asc_nulls_last(name) for name in study.TRADING_ORDER]
    return {
        "issues": issues.drop("coupon").orderBy(*trading_order),
        "securities": securities.orderBy(*trading_order),
        "tenure_series": study.tenure_series(trades),
        "event_window": study.filter_trades_around_event(issues),
        "two_payments_left": study.filter_by_remaining_payments(issues),
        "quarterly_volume": study.quarterly_volume(issues, sized_on=issues),
        "correlations": study.compute_feature_correlations(issues),
        "feature_summary": study.feature_summary(issues),
        "maturity_yield_grid": study.maturity_yield_grid(issues),
    }


def run_bond_study(records: DataFrame, output_path: str) -> str:
    """Publish all study tables atomically under ``output_path`` and return their directory."""
    spark = records.sparkSession
    tables = build_study_tables(records)

    def write_tables(snapshot_dir: str) -> None:
        map_concurrently(
            spark,
            lambda name: write_as_dealt(tables[name], f"{snapshot_dir}/{name}"),
            tables,
        )

    return SnapshotStore(spark, output_path).replace_with(write_tables)
