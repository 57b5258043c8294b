"""Predict the probability that an area's recession signal triggers within three observations."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from macrotide.models.scoring import roc_auc
from macrotide.operators.series import (
    LONG_WINDOW_ROWS,
    SHORT_WINDOW_ROWS,
    sahm_indicator,
)
from macrotide.plans.labour.recession import (
    ROW_KEY,
    SIGNAL_THRESHOLD,
    build_area_series,
)
from macrotide.scratch import materialize
from macrotide.sources.datasets import read_dataset

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2019, 1, 1)
LOOKAHEAD_ROWS = 3

_FEATURES = ("indicator", "projected", "unsteadiness")
_L2_PENALTY = 0.001


def _projected_indicator(window: WindowSpec, steps: int) -> Column:
    """Project the indicator ``steps`` rows ahead, holding unemployment at its current rate."""

    def projected_mean(window_size: int) -> Column:
        observed_rows = max(window_size - steps, 1)
        observed_sum = F.sum("u_rate").over(window.rowsBetween(1 - observed_rows, 0))
        return (
            observed_sum + (window_size - observed_rows) * F.col("u_rate")
        ) / window_size

    return projected_mean(SHORT_WINDOW_ROWS) - projected_mean(LONG_WINDOW_ROWS)


def build_onset_examples(labour: DataFrame) -> DataFrame:
    """Build features and labels for rows below the signal threshold that have three following rows.

    The ``onset`` label is true if the signal triggers in those three rows, and ``settled_on`` is
    the date of the last one. Features use only the current and preceding rows.
    """

    def add_features_and_label(df: DataFrame, window: WindowSpec) -> DataFrame:
        lookahead_max = F.max("indicator").over(window.rowsBetween(1, LOOKAHEAD_ROWS))
        projections = [
            _projected_indicator(window, steps)
            for steps in range(1, LOOKAHEAD_ROWS + 1)
        ]
        return df.withColumn(
            "indicator", sahm_indicator(F.col("u_rate"), window)
        ).withColumns(
            {
                "projected": F.greatest(*projections),
                "unsteadiness": F.stddev_pop("u_rate").over(
                    window.rowsBetween(1 - LONG_WINDOW_ROWS, 0)
                ),
                "onset": F.coalesce(lookahead_max >= SIGNAL_THRESHOLD, F.lit(False)),
                "settled_on": F.lead("date", LOOKAHEAD_ROWS).over(window),
            }
        )

    area_series = build_area_series(labour).with_neighbours(
        add_features_and_label, before=LONG_WINDOW_ROWS - 1, after=LOOKAHEAD_ROWS
    )
    return area_series.rows().where(
        (F.col("indicator") < SIGNAL_THRESHOLD) & F.col("settled_on").isNotNull()
    )


def _fit_log_odds(train_examples: DataFrame) -> Column:
    """Fit a logistic regression and return its log odds, or a heuristic if a class is missing."""
    if train_examples.select("onset").distinct().count() < 2:
        log.warning(
            "no past downturn to learn from; using the projected indicator as it is"
        )
        return 10 * (F.col("projected") - SIGNAL_THRESHOLD)
    labelled = train_examples.select(
        array_to_vector(F.array(*_FEATURES)).alias("features"),
        F.col("onset").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-5).fit(labelled)
    terms = [
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients, _FEATURES)
    ]
    return sum(terms, F.lit(model.intercept))


def predict_onset_probabilities(
    labour: DataFrame, first_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Score examples from ``first_day`` on, training on those whose label was known before it."""
    examples = materialize(build_onset_examples(labour))
    log_odds = _fit_log_odds(examples.where(F.col("settled_on") < first_day))
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return examples.where(F.col("date") >= first_day).select(
        *ROW_KEY, "indicator", "onset", probability
    )


def evaluate_holdout_auc(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the predicted probability and of the baseline indicator."""
    return roc_auc(predictions, "onset", ["probability", "indicator"])


def predict_recession_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each area's probability of a signal within three months, and log the holdout AUC."""
    predictions = predict_onset_probabilities(
        read_dataset(spark, data_dir, "labour_force")
    )
    for metrics in evaluate_holdout_auc(predictions).collect():
        log.info("held-out quality of the recession warning: %s", metrics)
    return predictions


def recession_onset_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the recession onset model against the baseline indicator on the holdout years."""
    return evaluate_holdout_auc(
        predict_onset_probabilities(read_dataset(spark, data_dir, "labour_force"))
    )
