"""Per-group PCA: Spark computes the covariance matrices and NumPy their eigendecompositions."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_principal_components(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    count: int,
    min_rows: int = 2,
) -> DataFrame:
    """Return the ``variance``, ``share`` and unit-norm ``weights`` of each group's top components.

    ``columns`` must have no nulls. Groups with fewer than ``min_rows`` rows, or in which all columns
    are constant, are dropped. Each component is signed so that its largest weight is positive.
    """
    num_columns = len(columns)

    @F.pandas_udf(
        "array<struct<variance: double, share: double, weights: array<double>>>"
    )
    def decompose_udf(matrices: pd.Series) -> pd.Series:
        return matrices.map(
            lambda flat: _compute_top_components(
                flat.reshape(num_columns, num_columns), count
            )
        )

    covariances = [F.covar_samp(*sorted(pair)) for pair in product(columns, repeat=2)]
    has_variance = F.array(*[F.min(name) < F.max(name) for name in columns])
    moments_df = df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.array(*covariances).alias("matrix"),
        F.array_contains(has_variance, True).alias("varies"),
    )
    components_df = moments_df.where((F.col("n") >= min_rows) & F.col("varies")).select(
        *by, "n", F.posexplode(decompose_udf("matrix")).alias("index", "found")
    )
    return components_df.select(
        *by, (F.col("index") + 1).alias("component"), "n", "found.*"
    )


def _compute_top_components(covariance: np.ndarray, count: int) -> list[dict]:
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return [
        {
            "variance": variance,
            "share": variance / covariance.trace(),
            "weights": weights * np.sign(weights[np.abs(weights).argmax()]),
        }
        for variance, weights in zip(
            eigenvalues[::-1][:count].clip(0), eigenvectors.T[::-1]
        )
    ]
