"""The Hodrick-Prescott filter for many series at once."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hodrick_prescott_filter(
    df: DataFrame, column: str, period_col: str, by: Sequence[str], smoothing: float
) -> DataFrame:
    """Return the Hodrick-Prescott ``trend`` of each series.

    The trend minimises squared errors plus ``smoothing`` times its squared second differences. Rows
    are treated as evenly spaced. A series must have one finite value per calendar period, which
    keeps it small enough to be solved in memory.
    """

    @F.pandas_udf("array<double>")
    def trend_udf(series: pd.Series) -> pd.Series:
        trends = [
            pd.Series(
                list(_compute_trend(np.column_stack(list(batch)), smoothing).T),
                index=batch.index,
            )
            for _, batch in series.groupby(series.map(len))
        ]
        return pd.concat(trends).sort_index()

    points = F.sort_array(F.collect_list(F.struct(period_col, column)))
    series_df = df.groupBy(*by).agg(
        points[period_col].alias(period_col), points[column].alias(column)
    )
    smoothed_df = series_df.withColumn("trend", trend_udf(column))
    return smoothed_df.select(*by, F.inline(F.arrays_zip(period_col, column, "trend")))


def _compute_trend(values: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the trend of each column.

    With D for second differences, the cycle is ``D' (D D' + I / smoothing)^-1 D values``. Solving
    for the cycle preserves a series' mean, and any straight line, exactly.
    """
    if len(values) < 3:
        return values
    solution = _solve_banded(6 + 1 / smoothing, np.diff(values, 2, axis=0))
    return values - np.diff(np.pad(solution, ((2, 2), (0, 0))), 2, axis=0)


def _solve_banded(diagonal: float, rhs: np.ndarray) -> np.ndarray:
    """Solve the system with bands (1, -4, diagonal, -4, 1) in linear time by LDL' factorisation."""
    # Two rows of padding at each end, with infinite pivots, avoid boundary checks in the loops.
    solution = np.pad(rhs, ((2, 2), (0, 0)))
    pivot = np.full(len(solution), np.inf)
    lower = np.zeros(len(solution))
    interior_rows = range(2, len(solution) - 2)
    for row in interior_rows:
        off_diagonal = -4 - lower[row - 1]
        lower[row] = off_diagonal / pivot[row - 1]
        pivot[row] = diagonal - lower[row] * off_diagonal - 1 / pivot[row - 2]
        solution[row] -= (
            lower[row] * solution[row - 1] + solution[row - 2] / pivot[row - 2]
        )
    for row in reversed(interior_rows):
        solution[row] = (solution[row] - solution[row + 2]) / pivot[row]
        solution[row] -= lower[row + 1] * solution[row + 1]
    return solution[2:-2]
