"""Test reports with no SQL equivalent against brute-force solutions, error bounds or holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from macrotide.plans.bonds import curves, movements, regimes
from macrotide.plans.bonds import sql as bond_sql
from macrotide.plans.funds import returns
from macrotide.plans.funds import sql as fund_sql
from macrotide.plans.labour import onset, trends
from macrotide.plans.labour import sql as labour_sql
from macrotide.plans.prices import coverage, distribution, forecast, premises
from macrotide.plans.prices import sql as price_sql
from macrotide.plans.prices.observations import compute_monthly_medians
from macrotide.sources.datasets import read_dataset
from tests.comparison import (
    assert_matches_sql,
    assert_tables_equal,
    run_query,
    collect_sorted_rows,
    to_pandas,
)

LOG_PRICES_SQL = (
    f"WITH {price_sql.OBSERVATIONS_CTE} SELECT *, ln(price) AS y FROM observations"
)


def test_approx_quartiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    groups_pdf = run_query(
        f"""SELECT item_code, year(date) AS year, list(price ORDER BY price) AS prices
            FROM price_feed WHERE date IS NOT NULL AND item_code IS NOT NULL
            AND {price_sql.VALID_PRICE_FILTER} GROUP BY ALL""",
        data_dir,
    )
    merged_pdf = to_pandas(distribution.approx_price_quartiles(spark, data_dir)).merge(
        groups_pdf, "outer"
    )
    for row in merged_pdf.itertuples():
        assert (row.n, row.min, row.max) == (
            len(row.prices),
            row.prices[0],
            row.prices[-1],
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = np.flatnonzero(row.prices == estimate) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.001 * row.n + 1


def test_estimates_stay_within_error_bounds_for_single_large_group(spark):
    num_rows = 200_000
    feed_df = spark.range(num_rows).select(
        F.expr("TIMESTAMP_NTZ '2024-01-31' + make_dt_interval(id % 2)").alias("date"),
        F.floor(F.col("id") / 2).alias("premise_code"),
        F.lit(1).alias("item_code"),
        (F.col("id") * 7919 % num_rows + 1.0).alias("price"),
    )
    row = distribution.estimate_quartiles(feed_df).first()
    expected = [num_rows * quantile for quantile in (0.25, 0.5, 0.75)]
    assert [row.q1, row.median, row.q3] == pytest.approx(expected, abs=0.001 * num_rows)
    premise_counts = [
        row.premises
        for row in coverage.estimate_coverage(
            coverage.build_monthly_sketches(feed_df)
        ).collect()
    ]
    assert premise_counts == pytest.approx([num_rows / 2] * 3, rel=0.03)


def test_premise_coverage_approximates_exact_distinct_count(spark, data_dir):
    exact_pdf = run_query(
        f"""SELECT grain, item_code, date_trunc(grain, date)::DATE AS period_start,
                   count(*) AS row_count, count(DISTINCT premise_code) AS shops
            FROM (SELECT *, unnest(['month', 'year']) AS grain FROM price_feed)
            WHERE {price_sql.NON_NULL_KEY_FILTER} GROUP BY ALL""",
        data_dir,
    )
    merged_pdf = to_pandas(coverage.approx_premise_coverage(spark, data_dir)).merge(
        exact_pdf, "outer"
    )
    assert (
        (merged_pdf.premises - merged_pdf.shops).abs()
        <= np.maximum(2, 0.05 * merged_pdf.shops)
    ).all()


def solve_price_levels(data_dir: str) -> pd.Series:
    """Solve the ridge normal equations directly, after eliminating the item-month fixed effects."""
    prices_pdf = run_query(LOG_PRICES_SQL, data_dir)
    item_months = prices_pdf.groupby(["item_code", "month"])
    counts = (
        prices_pdf.groupby([prices_pdf.premise_code, item_months.ngroup()])
        .size()
        .unstack(fill_value=0)
        .values
    )
    matrix = np.diag(counts.sum(axis=1) + 1) - counts / counts.sum(axis=0) @ counts.T
    rhs = (
        (prices_pdf.y - item_months.y.transform("mean"))
        .groupby(prices_pdf.premise_code)
        .sum()
    )
    return pd.Series(100 * np.exp(np.linalg.solve(matrix, rhs)), rhs.index)


def test_price_levels_match_exact_ridge_solution(spark, data_dir):
    levels_df = premises.premise_price_levels(spark, data_dir)
    counts_sql = f"SELECT premise_code, count(*) AS observations FROM ({LOG_PRICES_SQL}) GROUP BY 1"
    assert_matches_sql(levels_df.drop("price_level"), counts_sql, data_dir)
    expected = solve_price_levels(data_dir).to_dict()
    assert dict(
        collect_sorted_rows(levels_df, "premise_code", "price_level")
    ) == pytest.approx(expected, rel=1e-8)


def test_segments_converge_and_outperform_equal_size_baseline(spark, data_dir):
    segments_df = premises.segment_premises(spark, data_dir)
    profiles_sql = f"""
        SELECT premise_code, round(avg(gap), 9) AS level, round(stddev_pop(gap), 9) AS spread
        FROM (SELECT *, y - avg(y) OVER (PARTITION BY item_code, month) AS gap FROM ({LOG_PRICES_SQL}))
        GROUP BY 1"""
    assert_matches_sql(segments_df.drop("segment"), profiles_sql, data_dir)

    segments_pdf = to_pandas(segments_df).sort_values(["level", "premise_code"])
    assert set(segments_pdf.segment) == {0, 1, 2, 3}
    points = segments_pdf[["level", "spread"]].to_numpy()
    centroids = segments_pdf.groupby("segment")[["level", "spread"]].mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.99
    baseline_sse = sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in np.array_split(points, 4)
    )
    assert ((points - centroids[segments_pdf.segment]) ** 2).sum() <= baseline_sse


def test_forecasts_cover_all_items_with_sufficient_history(spark, data_dir):
    forecasts_df = forecast.forecast_item_prices(spark, data_dir)
    expected_sql = f"""
        WITH {price_sql.MONTHLY_MEDIANS_CTE}, known AS (
            SELECT item_code, arg_max(median_price, month) AS last_known
            FROM medians WHERE month < DATE '2025-01-01' GROUP BY 1 HAVING count(*) >= 12
        )
        SELECT item_code, month, median_price AS actual, last_known
        FROM (SELECT *, make_date(2025, unnest(range(1, 6)), 1) AS month FROM known)
        LEFT JOIN medians USING (item_code, month)"""
    assert assert_matches_sql(forecasts_df.drop("forecast"), expected_sql, data_dir)
    assert (
        to_pandas(forecasts_df).forecast.between(0, np.inf, inclusive="neither").all()
    )


def test_forecasts_outperform_last_known_price_on_holdout_months(
    spark, larger_sample_dir
):
    errors_pdf = to_pandas(forecast.price_forecast_errors(spark, larger_sample_dir))
    assert len(errors_pdf) == 5
    assert (
        errors_pdf.forecast_error @ errors_pdf.tested
        < errors_pdf.last_known_error @ errors_pdf.tested
    )


def test_future_prices_do_not_leak_into_forecasts(spark, odd_dir):
    feed_df = read_dataset(spark, odd_dir, "price_feed")
    train_df = feed_df.where(F.year("date") < 2025)
    with_future_df, without_future_df = (
        forecast.generate_forecasts(compute_monthly_medians(df))
        for df in (feed_df, train_df)
    )
    assert_tables_equal(
        with_future_df.drop("actual").toArrow(),
        without_future_df.drop("actual").toArrow(),
    )


def test_holdout_errors_skip_months_with_null_actual(spark):
    rows = [(1.0, float(np.e), 1.0), (1.0, 1.0, float(np.exp(-3))), (None, 5.0, 5.0)]
    forecasts_df = spark.createDataFrame(
        rows, "actual double, forecast double, last_known double"
    )
    assert tuple(
        forecast.compute_holdout_errors(forecasts_df).first()
    ) == pytest.approx((2, 0.5, 1.5))


def test_bootstrap_intervals_match_normal_approximation(spark, data_dir):
    exact_pdf = run_query(
        f"""WITH {bond_sql.TRADES_CTE}
            SELECT tenure, date_trunc('month', trading_date)::DATE AS month, count(*) AS n,
                   avg(y) AS mean, min(y) AS least, max(y) AS most,
                   stddev_pop(y) / sqrt(count(*)) AS error
            FROM (SELECT *, tra_yie_close AS y FROM issues)
            WHERE y IS NOT NULL AND tenure IS NOT NULL AND trading_date IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    bands_pdf = to_pandas(movements.yield_series_bands(spark, data_dir)).merge(
        exact_pdf, "outer"
    )
    assert np.allclose(bands_pdf.mean_close, bands_pdf["mean"])
    assert (
        np.diff(bands_pdf[["least", "band_low", "band_high", "most"]]) >= -1e-9
    ).all()

    large_pdf = bands_pdf[bands_pdf.n >= 30]
    margins = np.outer(1.96 * large_pdf.error, [-1, 1])
    deviations = np.abs(
        large_pdf[["band_low", "band_high"]].sub(large_pdf["mean"], axis=0) - margins
    ).max(axis=1)
    assert (deviations <= 0.5 * large_pdf.error + 1e-9).mean() >= 0.95


def test_curve_fits_match_direct_least_squares_solution(spark, data_dir):
    fits_df = curves.yield_curve_fit(spark, data_dir)
    quotes_sql = f"""
        WITH {bond_sql.QUOTES_CTE} SELECT market_id, dataset, trading_date, tenure, tra_yie_close
        FROM quotes WHERE regexp_full_match(tenure, '[1-9][0-9]?Y')
        QUALIFY count(*) OVER (PARTITION BY market_id, dataset, trading_date) >= 4"""
    assert assert_matches_sql(fits_df.select(fits_df.columns[:5]), quotes_sql, data_dir)

    fits_pdf = to_pandas(fits_df)
    x = 0.0609 * 12 * fits_pdf.tenure.str[:-1].astype(int).to_numpy()
    slope_loading = (1 - np.exp(-x)) / x
    loadings = np.column_stack(
        [np.ones(len(x)), slope_loading, slope_loading - np.exp(-x)]
    )
    factors = fits_pdf[["level", "slope", "curvature"]].values
    yields = fits_pdf.tra_yie_close.values
    assert np.allclose(
        (loadings * factors).sum(axis=1), fits_pdf.fitted, rtol=0, atol=1e-9
    )
    for indices in fits_pdf.groupby(list(curves.CURVE_KEY)).indices.values():
        assert (
            np.abs(
                factors[indices]
                - np.linalg.lstsq(loadings[indices], yields[indices])[0]
            ).max()
            < 1e-7
        )


def test_curve_factors_are_covariance_eigenvectors(spark, data_dir):
    curves_pdf = run_query(
        f"""WITH {bond_sql.CURVES_CTE} FROM curves
            WHERE dataset = 'government_securities' AND y3 + y5 + y7 + y10 IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY market_id) >= 10""",
        data_dir,
    )
    factors_pdf = to_pandas(curves.yield_curve_factors(spark, data_dir)).sort_values(
        "component"
    )
    assert set(factors_pdf.market_id) == set(curves_pdf.market_id) != set()
    for market_id, market_pdf in factors_pdf.groupby("market_id"):
        yields = curves_pdf.loc[
            curves_pdf.market_id == market_id, ["y3", "y5", "y7", "y10"]
        ]
        covariance = yields.cov().values
        weights = market_pdf[["w3", "w5", "w7", "w10"]].values
        variances = np.linalg.eigvalsh(covariance)[:0:-1]
        assert list(zip(market_pdf.component, market_pdf.days)) == [
            (n, len(yields)) for n in (1, 2, 3)
        ]
        assert np.allclose(market_pdf.variance, variances)
        assert np.allclose(market_pdf.share, variances / covariance.trace())
        assert np.allclose(weights @ weights.T, np.eye(3))
        assert np.allclose(covariance @ weights.T, weights.T * variances)


def test_regimes_cover_trading_days_per_market_without_overlap(spark, data_dir):
    periods_df = regimes.detect_yield_regimes(spark, data_dir)
    day_counts_df = periods_df.groupBy("market_id").agg(F.sum("days").alias("days"))
    day_counts_sql = (
        "SELECT market_id, count(DISTINCT trading_date) AS days FROM quotes GROUP BY 1"
    )
    assert_matches_sql(
        day_counts_df, f"WITH {bond_sql.QUOTES_CTE} {day_counts_sql}", data_dir
    )
    for _, market_pdf in (
        to_pandas(periods_df).sort_values("period_no").groupby("market_id")
    ):
        assert (
            market_pdf.start_date.values[1:] > market_pdf.end_date.values[:-1]
        ).all()
        assert (market_pdf.regime != market_pdf.regime.shift()).all()
        assert (
            market_pdf.regime.shift()[market_pdf.regime == "recovering"] == "stressed"
        ).all()


def test_injected_shock_is_classified_as_stressed_then_recovering(spark):
    start_ordinal = date(2020, 1, 1).toordinal()
    shock_date = date(2020, 5, 1)

    def get_closing_yield(day):
        return 3 + 0.02 * (day % 2) + (day >= shock_date.toordinal())

    quotes_df = spark.createDataFrame(
        [
            (1, "bonds", "3Y", date.fromordinal(day), get_closing_yield(day))
            for day in range(start_ordinal, start_ordinal + 300)
        ],
        "market_id long, dataset string, tenure string, trading_date date, tra_yie_close double",
    )
    periods = (
        regimes.classify_regimes(regimes.compute_daily_stress(quotes_df))
        .orderBy("period_no")
        .collect()
    )
    assert [period.regime for period in periods] == [
        "calm",
        "stressed",
        "recovering",
        "calm",
    ]
    assert periods[1].start_date == shock_date and periods[1].mean_shift > 0


def test_sample_3y_yield_dip_is_stressed_and_most_days_are_calm(
    spark, larger_sample_dir
):
    periods_pdf = to_pandas(regimes.detect_yield_regimes(spark, larger_sample_dir))
    dip_pdf = periods_pdf[
        (periods_pdf.start_date <= date(2013, 5, 9))
        & (periods_pdf.end_date >= date(2013, 5, 9))
    ]
    assert set(dip_pdf.regime) == {"stressed"}
    assert (
        periods_pdf.days[periods_pdf.regime == "calm"].sum()
        > 0.7 * periods_pdf.days.sum()
    )


def test_shock_in_one_of_ten_series_is_classified_as_stressed(spark):
    rng = np.random.default_rng(0)
    start_ordinal = date(2020, 1, 1).toordinal()
    # All series share a cycle whose amplitude far exceeds the shock's effect on their mean.
    closes = (
        3 + 0.2 * np.sin(np.arange(300) / 9)[:, None] + rng.normal(0, 0.01, (300, 10))
    )
    closes[120, 4] -= 0.4
    quotes_df = spark.createDataFrame(
        [
            (
                1,
                "bonds",
                f"{years}Y",
                date.fromordinal(start_ordinal + day),
                float(close),
            )
            for (day, years), close in np.ndenumerate(closes)
        ],
        "market_id long, dataset string, tenure string, trading_date date, tra_yie_close double",
    )
    periods_pdf = to_pandas(
        regimes.classify_regimes(regimes.compute_daily_stress(quotes_df))
    )
    assert list(periods_pdf.start_date[periods_pdf.regime == "stressed"]) == [
        date.fromordinal(start_ordinal + 120)
    ]
    assert periods_pdf.days[periods_pdf.regime == "calm"].sum() > 270


def test_unemployment_trend_matches_dense_solution(spark, data_dir):
    trend_df = trends.unemployment_trend(spark, data_dir)
    rates_sql = f"WITH {labour_sql.MONTHLY_RATES_CTE} FROM rates"
    assert_matches_sql(trend_df.drop("trend"), rates_sql, data_dir)
    for _, area_pdf in to_pandas(trend_df).sort_values("month").groupby("area_id"):
        identity = np.eye(len(area_pdf))
        second_diff = np.diff(identity, 2, axis=0)
        expected = np.linalg.solve(
            identity + 129_600 * second_diff.T @ second_diff, area_pdf.u_rate
        )
        assert np.allclose(area_pdf.trend, expected, rtol=0, atol=1e-8)


def test_onset_labels_are_derived_from_next_three_rows(spark, data_dir):
    predictions_df = onset.predict_recession_onset(spark, data_dir)
    expected_sql = f"""
        WITH {labour_sql.INDICATORS_CTE}
        SELECT *, coalesce(max(indicator) OVER ahead >= 0.5, false) AS onset FROM indicators
        WINDOW ahead AS (
            PARTITION BY area_id ORDER BY date, seq ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING
        )
        QUALIFY count(*) OVER ahead = 3 AND indicator < 0.5 AND date >= DATE '2019-01-01'"""
    assert assert_matches_sql(
        predictions_df.drop("probability"), expected_sql, data_dir
    )
    assert to_pandas(predictions_df).probability.between(0, 1).all()


def test_onset_model_outperforms_indicator_on_holdout_years(spark, larger_sample_dir):
    auc = dict(
        collect_sorted_rows(
            onset.recession_onset_quality(spark, larger_sample_dir), "predictor", "auc"
        )
    )
    assert auc["probability"] > auc["indicator"] > 0.5


def test_future_rows_do_not_leak_into_onset_probabilities(spark, odd_dir):
    labour_df = read_dataset(spark, odd_dir, "labour_force")
    cutoff_date = date(2020, 6, 1)
    perturbed_rate = F.when(F.col("date") >= cutoff_date, 20.0).otherwise(
        F.col("u_rate")
    )
    original, perturbed = (
        onset.predict_onset_probabilities(df)
        .where(F.col("date") < cutoff_date)
        .drop("onset")
        .toArrow()
        for df in (labour_df, labour_df.withColumn("u_rate", perturbed_rate))
    )
    assert_tables_equal(perturbed, original)


def test_onset_falls_back_to_heuristic_without_training_data(spark, odd_dir):
    labour_df = read_dataset(spark, odd_dir, "labour_force")
    predictions_pdf = to_pandas(
        onset.predict_onset_probabilities(labour_df, first_day=date(2000, 1, 1))
    )
    assert (
        predictions_pdf.probability.between(0, 1).all()
        and predictions_pdf.probability.nunique() > 1
    )


def test_savings_factor_reproduces_final_balance(spark, data_dir):
    rates_sql = f"WITH {fund_sql.RATES_CTE} SELECT file_name, list(rate ORDER BY year) AS rates FROM rates"
    returns_pdf = to_pandas(returns.fund_savings_return(spark, data_dir))
    for fund in returns_pdf.merge(
        run_query(f"{rates_sql} GROUP BY 1", data_dir), "outer"
    ).itertuples():
        balance = 0.0
        for rate in fund.rates:
            balance = (balance + 1) * (1 + rate / 100)
        assert (fund.years, fund.balance) == (len(fund.rates), pytest.approx(balance))
        if balance > 0:
            implied_balance = sum(fund.yearly_factor ** np.arange(1, fund.years + 1))
            assert implied_balance == pytest.approx(balance, rel=1e-12)
        else:
            assert np.isnan(fund.yearly_factor)


def test_savings_factor_equals_growth_factor_for_constant_rate(spark):
    years = (1990, 1992, 1991)
    rows = [
        (str(rate), year, rate) for rate in (5.0, 0.0, -50.0, -100.0) for year in years
    ]
    rates_df = spark.createDataFrame(rows, "file_name string, year int, rate double")
    factors = dict(
        collect_sorted_rows(
            returns.compute_savings_return(rates_df), "file_name", "yearly_factor"
        )
    )
    assert factors == pytest.approx(
        {"5.0": 1.05, "0.0": 1.0, "-50.0": 0.5, "-100.0": None}
    )
