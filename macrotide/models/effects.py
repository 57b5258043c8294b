"""A two-way effects model with millions of units, solved by conjugate gradients.

The model is ``value = unit effect + group effect``, with a ridge penalty of 1 on the unit effects.
Each group effect is a plain mean once the unit effects are known, which leaves one symmetric,
positive definite system for the units. The solver is matrix-free: a matrix-vector product takes two
joins and two aggregations. All vectors stay in DataFrames; only a few scalars per iteration reach
the driver.
"""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from macrotide import settings
from macrotide.operators.joins import LookupJoin
from macrotide.scratch import CheckpointSlot, materialize


class _UnitEffectsSystem:
    """The linear system for the unit effects.

    ``units`` holds the right-hand side (``target``) and the matrix ``diagonal``.
    """

    def __init__(
        self, df: DataFrame, value: str, unit: str, group_cols: Sequence[str]
    ) -> None:
        self._unit, self._group = unit, list(group_cols)
        self._cells = materialize(
            df.groupBy(unit, *group_cols).agg(
                F.count("*").alias("n"), F.sum(value).alias("total")
            )
        )
        n = F.col("n")
        groups_df = materialize(
            self._cells.groupBy(*group_cols).agg(
                F.sum(n).alias("group_n"),
                (F.sum("total") / F.sum(n)).alias("group_mean"),
            )
        )
        self._by_group = LookupJoin.choose(self._cells, groups_df, group_cols)
        self.units = materialize(
            self._by_group.apply(self._cells, groups_df, "inner")
            .groupBy(unit)
            .agg(
                F.sum(n).alias("n"),
                F.sum(F.col("total") - n * F.col("group_mean")).alias("target"),
                (1 + F.sum(n * (1 - n / F.col("group_n")))).alias("diagonal"),
            )
        )
        # Partition the cells by unit once, so that only the vectors are shuffled. A unit has at most
        # one cell per group, and lost cache partitions are reloaded from the materialized table.
        num_partitions = settings.get_shuffle_partitions(df.sparkSession)
        self._cells = (
            self._cells.drop("total").repartition(num_partitions, unit).persist()
        )

    def close(self) -> None:
        self._cells.unpersist()

    def multiply(
        self, units_df: DataFrame, vector_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, the product of the system matrix and ``vector_col``."""
        n = F.col("n")
        group_means_df = (
            self._cells.join(
                units_df.select(self._unit, vector_col).hint("shuffle_hash"), self._unit
            )
            .groupBy(*self._group)
            .agg((F.sum(n * F.col(vector_col)) / F.sum(n)).alias("group_mean"))
        )
        absorbed_df = (
            self._by_group.apply(self._cells, group_means_df, "inner")
            .groupBy(self._unit)
            .agg(F.sum(n * F.col("group_mean")).alias("absorbed"))
        )
        product = (n + 1) * F.col(vector_col) - F.col("absorbed")
        return (
            units_df.join(absorbed_df, self._unit)
            .withColumn(output_col, product)
            .drop("absorbed")
        )


def fit_ridge_effects(
    df: DataFrame,
    value: str,
    unit: str,
    group_cols: Sequence[str],
    tolerance: float = 1e-9,
    max_steps: int = 1000,
) -> DataFrame:
    """Fit the model and return each unit's row count ``n`` and ``effect``.

    Uses the variant of Chronopoulos and Gear (1989), which needs one Spark write per iteration. It
    converges when no unit's effect, refitted on its own, would change by more than ``tolerance``.
    """
    with closing(_UnitEffectsSystem(df, value, unit, group_cols)) as system:
        return _solve_conjugate_gradient(system, tolerance, max_steps).select(
            unit, "n", "effect"
        )


def _solve_conjugate_gradient(
    system: _UnitEffectsSystem, tolerance: float, max_steps: int
) -> DataFrame:
    checkpoint = CheckpointSlot()
    residual = F.col("residual")
    preconditioned_residual = F.col("nudge")
    zeros = dict.fromkeys(("effect", "direction", "direction_image"), F.lit(0.0))
    state_df = system.units.withColumnRenamed("target", "residual").withColumns(zeros)
    prev_energy = prev_step_size = None
    for _ in range(max_steps):
        preconditioned_df = state_df.withColumn("nudge", residual / F.col("diagonal"))
        state_df, metrics = _checkpoint_solver_state(
            system.multiply(preconditioned_df, "nudge", "nudge_image"), checkpoint
        )
        if not metrics["energy"]:
            return state_df

        # Only the weak ridge penalty constrains a constant shift of all effects, so it converges
        # slowly. The effects sum to zero anyway, so penalising that shift keeps the same solution.
        shift_penalty = metrics["stiffness"] * metrics["nudge"]
        curvature = metrics["curvature"] + shift_penalty * metrics["nudge"]
        beta = metrics["energy"] / prev_energy if prev_energy else 0.0
        if prev_step_size:
            curvature -= beta * metrics["energy"] / prev_step_size
        step_size = metrics["energy"] / curvature

        direction = preconditioned_residual + beta * F.col("direction")
        direction_image = (
            F.col("nudge_image") + shift_penalty + beta * F.col("direction_image")
        )
        state_df = state_df.withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * direction_image,
            }
        )
        if metrics["largest_nudge"] <= tolerance:
            return state_df
        prev_energy = metrics["energy"]
        prev_step_size = step_size
    raise RuntimeError(f"the effects have not converged after {max_steps} steps")


def _checkpoint_solver_state(
    state_df: DataFrame, checkpoint: CheckpointSlot
) -> tuple[DataFrame, dict[str, float]]:
    """Checkpoint the solver's vectors and collect its scalar metrics during the same write."""
    preconditioned_residual = F.col("nudge")
    observation = Observation()
    observed_df = state_df.observe(
        observation,
        F.sum(preconditioned_residual * F.col("residual")).alias("energy"),
        F.sum(preconditioned_residual * F.col("nudge_image")).alias("curvature"),
        F.sum(preconditioned_residual).alias("nudge"),
        F.max(F.abs(preconditioned_residual)).alias("largest_nudge"),
        F.try_divide(F.avg("diagonal"), F.count("*")).alias("stiffness"),
    )
    return checkpoint.replace(observed_df), observation.get
