"""Test every report that can be expressed in SQL against its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from macrotide.jobs import sql as job_sql
from macrotide.plans.bonds import sql as bond_sql
from macrotide.plans.funds import sql as fund_sql
from macrotide.plans.labour import sql as labour_sql
from macrotide.plans.prices import sql as price_sql
from macrotide.reports import REPORTS
from tests.comparison import assert_matches_sql
from tests.inputs import LOW_THRESHOLD_CONF

REFERENCE_SQL = {
    "dedup_prices_first": price_sql.DEDUPLICATED_PRICES,
    "enrich_prices": price_sql.ENRICHED_PRICES,
    "price_feed_quality": price_sql.FEED_QUALITY,
    "price_months_due": price_sql.MONTHS_DUE,
    "reconcile_archive_with_feed": price_sql.ARCHIVE_MISMATCHES,
    "price_spells": price_sql.SPELLS,
    "month_end_price_panel": price_sql.MONTH_END_PANEL,
    "price_change_frequency": price_sql.CHANGE_FREQUENCY,
    "price_histogram": price_sql.HISTOGRAM,
    "describe_item_prices": price_sql.ITEM_SUMMARY,
    "price_outliers": price_sql.OUTLIERS,
    "monthly_price_rollup": price_sql.LOCATION_ROLLUP,
    "cheapest_premises": price_sql.CHEAPEST_PREMISES,
    "item_price_inflation": price_sql.ITEM_INFLATION,
    "price_momentum_signal": price_sql.MOMENTUM,
    "chained_price_index": price_sql.CHAINED_INDEX,
    "item_price_correlation": price_sql.CHANGE_CORRELATIONS,
    "link_duplicate_premises": price_sql.DUPLICATE_PREMISES,
    "merged_premise_prices": price_sql.MERGED_HISTORIES,
    "decode_bond_responses": bond_sql.DECODED_RESPONSES,
    "order_bond_responses": bond_sql.ORDERED_RESPONSES,
    "flatten_bond_responses": bond_sql.RESPONSE_FIELDS,
    "bond_field_drift": bond_sql.FIELD_DRIFT,
    "bond_days_due": bond_sql.DAYS_DUE,
    "validate_bond_text": bond_sql.INVALID_FIELDS,
    "strictly_typed_bonds": bond_sql.VALID_TYPED_RECORDS,
    "bond_history_gaps": bond_sql.HISTORY_GAPS,
    "bond_quote_revisions": bond_sql.QUOTE_REVISIONS,
    "verify_daily_change": bond_sql.RECONCILED_CHANGES,
    "tenures_first_seen": bond_sql.TENURES_FIRST_SEEN,
    "stamp_bond_provenance": bond_sql.STAMPED_PROVENANCE,
    "sort_clean_quotes": bond_sql.NUMBERED_TRADES,
    "bond_event_window": bond_sql.EVENT_WINDOW,
    "bonds_two_payments_left": bond_sql.TWO_PAYMENTS_REMAINING,
    "bond_tenure_series": bond_sql.TENURE_SERIES,
    "quarterly_bond_volume": bond_sql.QUARTERLY_VOLUME,
    "volume_trend_fit": bond_sql.VOLUME_TREND,
    "bond_correlation_matrix": bond_sql.FEATURE_CORRELATIONS,
    "describe_bond_features": bond_sql.FEATURE_SUMMARY,
    "maturity_yield_heatmap": bond_sql.MATURITY_YIELD_GRID,
    "issue_security_spread": bond_sql.SPREADS,
    "yield_curve_by_day": bond_sql.DAILY_CURVES,
    "yield_inversion_episodes": bond_sql.INVERSIONS,
    "yield_shock_windows": bond_sql.SHOCKS,
    "rolling_yield_volatility": bond_sql.VOLATILITY,
    "monthly_yield_bars": bond_sql.MONTHLY_BARS,
    "bond_clean_prices": bond_sql.VALUATIONS,
    "bond_holding_returns": bond_sql.HOLDING_RETURNS,
    "yield_rebound": bond_sql.REBOUND,
    "inversion_lead_times": bond_sql.LEAD_TIMES,
    "recession_signal": labour_sql.SIGNAL,
    "labour_rolling_means": labour_sql.MOVING_AVERAGES,
    "first_recession_crossing": labour_sql.CROSSINGS,
    "recession_episodes": labour_sql.EPISODES,
    "classic_sahm_rule": labour_sql.STANDARD_SAHM_RULE,
    "labour_seasonal_adjustment": labour_sql.SEASONAL_ADJUSTMENT,
    "state_monthly_overview": labour_sql.STATE_OVERVIEW,
    "national_recession_signal": labour_sql.NATIONAL_SIGNAL,
    "read_envelope_provenance": fund_sql.PROVENANCE,
    "fund_compound_growth": fund_sql.COMPOUND_GROWTH,
    "fund_real_returns": fund_sql.REAL_RETURNS,
    "create_declared_tables": job_sql.TABLE_STATUSES,
    "load_fund_dividends": job_sql.FUND_DIVIDENDS,
    "load_item_lookup": job_sql.ITEM_CATALOG,
    "load_premise_lookup": job_sql.PREMISE_CATALOG,
    "refresh_bond_history": job_sql.REFRESHED_HISTORY,
    "evolve_bond_history": job_sql.HISTORY_WITH_EXTRA_FIELDS,
    "analyse_bond_yields": job_sql.ISSUES_WITH_FEATURES,
    "export_bond_envelopes": job_sql.EXPORTED_HISTORIES,
    "advance_load_marks": job_sql.ADVANCED_WATERMARKS,
    "stale_tables": job_sql.STALE_TABLES,
    "recover_late_prices": job_sql.RECOVERED_PRICES,
    "write_time_partitioned": job_sql.TIME_PARTITIONS,
    "write_range_partitioned": job_sql.RANGE_PARTITIONS,
}

# Reports that switch to a different query plan when a group or lookup table is large.
SIZE_DEPENDENT_QUERIES = [
    "bond_field_drift",
    "bond_quote_revisions",
    "chained_price_index",
    "cheapest_premises",
    "classic_sahm_rule",
    "describe_bond_features",
    "describe_item_prices",
    "enrich_prices",
    "export_bond_envelopes",
    "first_recession_crossing",
    "fund_compound_growth",
    "inversion_lead_times",
    "item_price_inflation",
    "labour_rolling_means",
    "link_duplicate_premises",
    "merged_premise_prices",
    "month_end_price_panel",
    "monthly_price_rollup",
    "order_bond_responses",
    "price_change_frequency",
    "price_feed_quality",
    "price_histogram",
    "price_momentum_signal",
    "price_outliers",
    "price_spells",
    "quarterly_bond_volume",
    "recession_episodes",
    "recession_signal",
    "reconcile_archive_with_feed",
    "recover_late_prices",
    "refresh_bond_history",
    "sort_clean_quotes",
    "state_monthly_overview",
    "tenures_first_seen",
    "yield_rebound",
]

CASES = [
    *[("sample", name) for name in REFERENCE_SQL],
    *[("odd", name) for name in REFERENCE_SQL],
    *[("odd-and-large", name) for name in SIZE_DEPENDENT_QUERIES],
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    low_threshold_spark = spark.newSession()
    for key, value in LOW_THRESHOLD_CONF.items():
        low_threshold_spark.conf.set(key, value)
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (spark, odd_dir),
        "odd-and-large": (low_threshold_spark, odd_dir),
    }

    def compare(tables, name):
        session, data_dir = inputs[tables]
        return assert_matches_sql(
            REPORTS[name](session, data_dir), REFERENCE_SQL[name], data_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_report_matches_reference_sql(request, comparisons, tables, name):
    rows_compared = comparisons[request.node.name].result()
    assert rows_compared > 0 or tables == "sample"
