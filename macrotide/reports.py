"""Registry of the reports and trial runs available from the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from macrotide.jobs import marks, trials
from macrotide.plans.bonds import (
    curves,
    movements,
    outlook,
    regimes,
    service,
    study,
    valuation,
)
from macrotide.plans.bonds import quality as bond_quality
from macrotide.plans.funds import returns
from macrotide.plans.labour import onset, recession, states, trends
from macrotide.plans.prices import (
    comovement,
    coverage,
    distribution,
    forecast,
    history,
    inflation,
    observations,
    places,
    premises,
)
from macrotide.plans.prices import quality as price_quality

_REPORT_FUNCTIONS = (
    observations.dedup_prices_first,
    observations.enrich_prices,
    price_quality.price_feed_quality,
    price_quality.price_months_due,
    price_quality.reconcile_archive_with_feed,
    history.price_spells,
    history.month_end_price_panel,
    history.price_change_frequency,
    distribution.price_histogram,
    distribution.describe_item_prices,
    distribution.price_outliers,
    distribution.approx_price_quartiles,
    places.monthly_price_rollup,
    places.cheapest_premises,
    inflation.item_price_inflation,
    inflation.price_momentum_signal,
    inflation.chained_price_index,
    comovement.item_price_correlation,
    coverage.approx_premise_coverage,
    premises.premise_price_levels,
    premises.segment_premises,
    premises.link_duplicate_premises,
    premises.merged_premise_prices,
    forecast.forecast_item_prices,
    forecast.price_forecast_errors,
    service.decode_bond_responses,
    service.order_bond_responses,
    service.flatten_bond_responses,
    service.bond_field_drift,
    service.bond_days_due,
    bond_quality.validate_bond_text,
    bond_quality.strictly_typed_bonds,
    bond_quality.bond_history_gaps,
    bond_quality.bond_quote_revisions,
    bond_quality.verify_daily_change,
    bond_quality.tenures_first_seen,
    bond_quality.stamp_bond_provenance,
    study.sort_clean_quotes,
    study.bond_event_window,
    study.bonds_two_payments_left,
    study.bond_tenure_series,
    study.quarterly_bond_volume,
    study.volume_trend_fit,
    study.bond_correlation_matrix,
    study.describe_bond_features,
    study.maturity_yield_heatmap,
    curves.issue_security_spread,
    curves.yield_curve_by_day,
    curves.yield_inversion_episodes,
    curves.yield_curve_fit,
    curves.yield_curve_factors,
    movements.yield_shock_windows,
    movements.rolling_yield_volatility,
    movements.monthly_yield_bars,
    movements.yield_series_bands,
    regimes.detect_yield_regimes,
    valuation.bond_clean_prices,
    outlook.bond_holding_returns,
    outlook.yield_rebound,
    outlook.inversion_lead_times,
    recession.recession_signal,
    recession.labour_rolling_means,
    recession.first_recession_crossing,
    recession.recession_episodes,
    recession.classic_sahm_rule,
    trends.labour_seasonal_adjustment,
    trends.unemployment_trend,
    states.state_monthly_overview,
    states.national_recession_signal,
    onset.predict_recession_onset,
    onset.recession_onset_quality,
    returns.read_envelope_provenance,
    returns.fund_compound_growth,
    returns.fund_real_returns,
    returns.fund_savings_return,
    trials.create_declared_tables,
    trials.load_fund_dividends,
    trials.load_item_lookup,
    trials.load_premise_lookup,
    trials.refresh_bond_history,
    trials.evolve_bond_history,
    trials.analyse_bond_yields,
    trials.export_bond_envelopes,
    trials.advance_load_marks,
    marks.stale_tables,
    trials.recover_late_prices,
    trials.write_time_partitioned,
    trials.write_range_partitioned,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report for report in _REPORT_FUNCTIONS
}
