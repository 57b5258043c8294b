"""The correlation matrix of many short series with gaps, computed tile by tile."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide import settings
from macrotide.scratch import materialize

_CORRELATION_SCHEMA = "a long, b long, n int, r double"


def correlate_series(
    df: DataFrame,
    series_col: str,
    period_col: str,
    value_col: str,
    min_common: int,
    block_size: int = 128,
) -> DataFrame:
    """Return Pearson's ``r`` for each series pair ``a`` < ``b`` over their ``n`` common periods.

    ``r`` is null if either series is constant. ``df`` must have one finite value per integer series
    id and calendar period. Series are hashed into blocks, and each tile of the matrix is one small
    task, so only whole series are shuffled: no row is ever created per pair and period.
    """
    series_df = df.groupBy(F.col(series_col).alias("id")).agg(
        F.collect_list(F.struct(period_col, value_col)).alias("points")
    )
    series_df = materialize(
        series_df.where(F.size("points") >= min_common).select(
            "id",
            F.col("points")[period_col].alias("periods"),
            F.col("points")[value_col].alias("numbers"),
        )
    )
    num_blocks = max(1, math.ceil(series_df.count() / block_size))
    tiles_df = (
        series_df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(num_blocks)))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {"row": F.least("block", "facing"), "column": F.greatest("block", "facing")}
        )
        .repartition(settings.get_shuffle_partitions(df.sparkSession), "row", "column")
    )
    correlations_df = tiles_df.groupBy("row", "column").applyInPandas(
        _correlate_tile, _CORRELATION_SCHEMA
    )
    return correlations_df.where(F.col("n") >= min_common)


def _correlate_tile(tile: pd.DataFrame) -> pd.DataFrame:
    all_periods = np.unique(np.concatenate(list(tile.periods)))
    dense = np.full((len(tile), len(all_periods)), np.nan)
    for row, periods, values in zip(dense, tile.periods, tile.numbers):
        row[np.searchsorted(all_periods, periods)] = values

    ids, block, paired_block = (
        tile[name].to_numpy() for name in ("id", "block", "facing")
    )
    left, right = np.nonzero((ids[:, None] < ids) & (paired_block[:, None] == block))
    common_mask = ~np.isnan(dense[left] + dense[right])
    x = _mean_center_rows(dense[left], common_mask)
    y = _mean_center_rows(dense[right], common_mask)
    scale = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    r = np.divide(
        (x * y).sum(axis=1), scale, out=np.full(len(scale), np.nan), where=scale > 0
    )
    return pd.DataFrame(
        {"a": ids[left], "b": ids[right], "n": common_mask.sum(axis=1), "r": r}
    )


def _mean_center_rows(matrix: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-centre each row where ``mask`` is true; other entries and constant rows are exactly zero."""
    row_min = matrix.min(axis=1, where=mask, initial=np.inf, keepdims=True)
    shifted = np.where(mask, matrix - row_min, 0.0)
    mean = shifted.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True).clip(1)
    return np.where(mask, shifted - mean, 0.0)
