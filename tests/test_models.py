"""Edge-case tests for the statistical models."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macrotide.models.bootstrap import _count_draws_below_rank, bootstrap_mean
from macrotide.models.clustering import k_means
from macrotide.models.correlation import correlate_series
from macrotide.models.effects import fit_ridge_effects
from macrotide.models.factors import compute_principal_components
from macrotide.models.forecasting import (
    SmoothingParams,
    fit_forecast_line,
    least_squares_slope,
)
from macrotide.models.scoring import roc_auc
from macrotide.models.smoothing import _compute_trend
from tests.comparison import assert_tables_equal, collect_sorted_rows, to_pandas


@given(
    st.lists(st.floats(-50, 50), min_size=1, max_size=40),
    st.sampled_from([1.0, 1600.0]),
)
def test_banded_trend_matches_dense_solution(values, smoothing):
    identity = np.eye(len(values))
    second_diff = np.diff(identity, 2, axis=0)
    expected = np.linalg.solve(
        identity + smoothing * second_diff.T @ second_diff, values
    )
    assert np.allclose(
        _compute_trend(np.array(values)[:, None], smoothing)[:, 0], expected, atol=1e-7
    )


@given(st.sets(st.integers(1, 10**9), min_size=1, max_size=5))
def test_shard_draw_counts_sum_to_resample_size(shard_boundaries):
    n = max(shard_boundaries)
    cumulative_draws = np.array(
        [
            _count_draws_below_rank(rank, n, seed=7, resamples=20)
            for rank in (0, *sorted(shard_boundaries))
        ]
    )
    assert (cumulative_draws[0] == 0).all() and (cumulative_draws[-1] == n).all()
    assert (np.diff(cumulative_draws, axis=0) >= 0).all()


def test_sharded_bootstrap_is_deterministic_with_expected_interval_width(spark):
    value = F.when(F.col("id") % 3 == 0, 0.5).otherwise(F.col("id") / 6000)
    sample_df = spark.range(6000).select(F.lit("all").alias("group"), value.alias("x"))
    first_df, second_df = (
        bootstrap_mean(df, "x", ["group"], shard_ranks=500)
        for df in (sample_df, sample_df.repartition(3))
    )
    assert_tables_equal(first_df.toArrow(), second_df.toArrow())
    interval = first_df.first()
    std_error = to_pandas(sample_df).x.std() / np.sqrt(6000)
    expected = [interval.mean - 1.96 * std_error, interval.mean + 1.96 * std_error]
    assert [interval.low, interval.high] == pytest.approx(expected, abs=0.3 * std_error)


def test_blockwise_correlation_covers_each_series_pair_once(spark):
    rng = np.random.default_rng(1)
    rows = [
        (series, period, 0.1 if series == 3 else rng.normal())
        for series in range(14)
        for period in range(9)
        if rng.random() < 0.7
    ]
    points_df = spark.createDataFrame(rows, "series long, period int, x double")
    wide_pdf = to_pandas(points_df).pivot(index="period", columns="series", values="x")
    overlap_counts = wide_pdf.notna().astype(int).T @ wide_pdf.notna().astype(int)
    actual = collect_sorted_rows(
        correlate_series(points_df, "series", "period", "x", min_common=4, block_size=3)
    )
    assert [row[:3] for row in actual] == [
        (a, b, n) for (a, b), n in overlap_counts.stack().items() if a < b and n >= 4
    ]
    for a, b, _, r in actual:
        assert r == (
            None if 3 in (a, b) else pytest.approx(wide_pdf[a].corr(wide_pdf[b]))
        )


@pytest.mark.usefixtures("everything_is_large")
def test_ridge_effects_handle_chained_disconnected_and_singleton_units(spark):
    chained_rows = [
        (unit, unit + step, float(unit * step)) for unit in range(4) for step in (0, 1)
    ] * 30
    rows = [*chained_rows, (4, 5, 1.0), (5, 5, 3.0), (6, 6, 9.0)]
    design_matrix = np.zeros((len(rows), 14))
    for design_row, (unit, group, _) in zip(design_matrix, rows):
        design_row[[unit, 7 + group]] = 1
    targets = [value for _, _, value in rows] + [0] * 7
    expected = np.linalg.lstsq(np.vstack([design_matrix, np.eye(7, 14)]), targets)[0][
        :7
    ]

    df = spark.createDataFrame(rows, "unit long, basket long, y double")
    actual = collect_sorted_rows(
        fit_ridge_effects(df, "y", "unit", ["basket"]), "unit", "effect"
    )
    assert [effect for _, effect in actual] == pytest.approx(expected, abs=1e-8)


def test_ridge_effects_raise_when_not_converged(spark):
    df = spark.createDataFrame(
        [(1, 1, 1.0), (2, 1, 3.0)], "unit long, basket long, y double"
    )
    with pytest.raises(RuntimeError, match="not converged"):
        fit_ridge_effects(df, "y", "unit", ["basket"], max_steps=1)


@pytest.mark.parametrize(
    ("points", "clusters"),
    [
        ([], 0),
        ([0.1] * 9, 1),
        ([0.1] * 7 + [0.7], 2),
        ([0.1] * 20 + [1.0, 1.000000001, 3.0], 4),
    ],
)
def test_k_means_uses_as_many_clusters_as_distinct_points_allow(
    spark, points, clusters
):
    df = spark.createDataFrame(list(enumerate(points)), "id long, x double")
    assignments = set(collect_sorted_rows(k_means(df, ["x"], "id", 4), "x", "cluster"))
    assert len(assignments) == len({cluster for _, cluster in assignments}) == clusters
    assert {cluster for _, cluster in assignments} <= {0, 1, 2, 3}


def test_k_means_raises_when_not_converged(spark):
    df = spark.range(40).withColumn("x", F.pow(1.5, "id"))
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(df, ["x"], "id", 4, max_passes=1)


def test_pca_excludes_constant_and_undersized_groups(spark):
    rows = [("line", float(n), 2.0 * n) for n in range(3)] + [("flat", 0.1, 0.7)] * 7
    df = spark.createDataFrame(
        [*rows, ("short", 1.0, 2.0)], "name string, a double, b double"
    )
    [component] = compute_principal_components(
        df, ["a", "b"], ["name"], count=1
    ).collect()
    assert (component.name, component.variance, component.share) == (
        "line",
        pytest.approx(5),
        pytest.approx(1),
    )
    assert component.weights == pytest.approx(np.array([1, 2]) / np.sqrt(5))


def test_full_drift_extrapolates_linear_trend_across_gaps(spark):
    points = [(period, 3 + 0.5 * period) for period in (-9, -8, -4, -1)]
    series_df = spark.createDataFrame(
        [(points,)], "points array<struct<period: int, value: double>>"
    )
    forecast_line = fit_forecast_line(
        F.col("points"), least_squares_slope(F.col("points")), SmoothingParams(0.6, 1.0)
    )
    assert tuple(series_df.select(forecast_line).first()[0]) == pytest.approx((3, 0.5))


def test_auc_counts_ties_as_half(spark):
    rows = [(True, 0.9, 1.0), (True, 0.4, 1.0), (False, 0.4, 1.0), (False, 0.1, 1.0)]
    scores_df = spark.createDataFrame(rows, "hit boolean, good double, blind double")
    actual = collect_sorted_rows(roc_auc(scores_df, "hit", ["good", "blind"]))
    assert actual == [("blind", 4, 2, 0.5), ("good", 4, 2, 0.875)]
    assert roc_auc(scores_df.where("hit"), "hit", ["good"]).first().auc is None
