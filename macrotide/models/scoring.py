"""Evaluation metrics for binary classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.operators.statistics import count_distinct_values


def roc_auc(df: DataFrame, label_col: str, score_cols: Sequence[str]) -> DataFrame:
    """Return ``cases``, ``positives`` and the exact ``auc`` for each ``predictor`` in ``score_cols``.

    The area under the ROC curve is the probability that a positive case outscores a negative one,
    with ties counting half. It is null unless both classes occur.
    """
    long_df = df.unpivot([label_col], list(score_cols), "predictor", "score")
    score_counts = count_distinct_values(
        long_df, "score", ["predictor"], F.count_if(label_col).alias("hits")
    )
    negatives = F.col("copies") - F.col("hits")
    u_statistic = F.sum(F.col("hits") * (F.col("misses_reached") - negatives / 2))
    return score_counts.running_sums(misses_reached=negatives).aggregate(
        F.sum("copies").alias("cases"),
        F.sum("hits").alias("positives"),
        F.try_divide(F.try_divide(u_statistic, F.sum("hits")), F.sum(negatives)).alias(
            "auc"
        ),
    )
