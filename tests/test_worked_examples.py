"""End-to-end report tests on small inputs with hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest

from macrotide.reports import REPORTS
from macrotide.sources.datasets import ISSUES, SECURITIES
from tests.comparison import collect_sorted_rows
from tests.inputs import make_price, make_quote, make_raw_df


@pytest.fixture
def report(spark):
    def run_report(name, *columns, **tables):
        input_dfs = {
            table: make_raw_df(spark, table, rows).coalesce(2)
            for table, rows in tables.items()
        }
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in collect_sorted_rows(REPORTS[name](spark, input_dfs), *columns)
        ]

    return run_report


def feed(*observations):
    return [
        make_price(seq, *observation) for seq, observation in enumerate(observations)
    ]


def history(*quotes, dataset=SECURITIES):
    return [
        {"seq": seq, "market_id": 1, "dataset": dataset, **quote}
        for seq, quote in enumerate(quotes)
    ]


def make_monthly_rows(area_id, **measures):
    """Build one row per month for an area, starting in January 2020."""
    return [
        {
            "seq": 100 * area_id + n,
            "area_id": area_id,
            "date": date(2020 + n // 12, n % 12 + 1, 1),
        }
        | dict(zip(measures, map(float, values)))
        for n, values in enumerate(zip(*measures.values()))
    ]


def test_chained_index_uses_only_premises_observed_in_both_months(report):
    prices = feed(
        ("2024-01-05", 1.0),
        ("2024-01-20", 3.0),
        ("2024-01-05", 10.0, 2),
        ("2024-03-05", 8.0),
        ("2024-03-05", 10.0, 2),
        ("2024-03-05", 99.0, 3),
        ("2024-04-05", 5.0, 4),
    )
    items = [
        {"item_code": 1, "item_category": category}
        for category in ("Rice", "Grain", None)
    ]
    assert report("chained_price_index", price_feed=prices, item_lookup=items) == [
        ("Grain", date(2024, 1, 1), 0, 1, 100),
        ("Grain", date(2024, 3, 1), 2, 2, 200),
        ("Grain", date(2024, 4, 1), 0, 1, 200),
    ]


def test_month_end_price_is_forward_filled_up_to_90_days(report):
    prices = feed(("2024-01-02", 1.0), ("2024-01-31 18:00", 2.0), ("2025-05-01", 3.0))
    assert report(
        "month_end_price_panel", "month_end", "price", "age_days", price_feed=prices
    ) == [
        (date(2024, 1, 31), 2, 0),
        (date(2024, 2, 29), 2, 29),
        (date(2024, 3, 31), 2, 60),
        (date(2024, 4, 30), 2, 90),
        (date(2025, 5, 31), 3, 30),
    ]


STICKY_PRICE_FEED = feed(
    *[
        (f"2024-01-0{day}", price)
        for day, price in enumerate([2.0, 0.0, 2.0, 4.0, 2.0], start=1)
    ],
    ("2024-01-02", 9.0),
)


def test_reverting_to_earlier_price_starts_new_spell(report):
    jan_1, _, jan_3, jan_4, jan_5 = (datetime(2024, 1, day) for day in range(1, 6))
    assert report("price_spells", price_feed=STICKY_PRICE_FEED) == [
        (1, 1, jan_1, jan_4, jan_3, 2, 2),
        (1, 1, jan_4, jan_5, jan_4, 4, 1),
        (1, 1, jan_5, None, jan_5, 2, 1),
    ]


def test_counts_price_increases_and_decreases_among_repeat_observations(report):
    expected = [(1, date(2024, 1, 1), 3, 1, 1, 100, -50)]
    assert report("price_change_frequency", price_feed=STICKY_PRICE_FEED) == expected


def test_counts_data_quality_issues_per_source_file(report):
    rows = feed(
        ("2024-01-10 08:00", math.nan),
        (None, 1.0),
        ("2024-01-10 08:00", None),
        ("2024-01-10 08:00", 2.0),
        ("2024-01-10 23:00", -1.0, 7),
        ("2024-01-11", 1.0, None),
    )
    assert report(
        "price_feed_quality",
        price_feed=[
            row | {"source_file": filename} for row, filename in zip(rows, "aabbbb")
        ],
        item_lookup=[{"item_code": 2}],
        premise_lookup=[{"premise_code": 1}] * 2,
    ) == [("a", 2, 1, 1, 0, 0, 0, 2, 0), ("b", 4, 1, 2, 2, 1, 3, 4, 1)]


PREMISES = [
    {"premise_code": 1, "state": "S", "district": "a", "address": "1 Main St"},
    {"premise_code": 2, "state": "S", "district": "b", "address": "1  MAIN st"},
]
MULTI_PREMISE_FEED = feed(
    ("2024-01-01", 1.0),
    ("2024-01-02", 2.0),
    ("2024-01-02", 6.0, 2),
    ("2024-01-03", 7.0, 3),
)


def test_rollup_aggregates_at_district_state_and_country_levels(report):
    columns = ("level", "state", "district", "observations", "premises", "median_price")
    assert report(
        "monthly_price_rollup",
        *columns,
        price_feed=MULTI_PREMISE_FEED,
        premise_lookup=PREMISES,
    ) == [
        ("country", None, None, 4, 3, 4),
        ("district", None, None, 1, 1, 7),
        ("district", "S", "a", 2, 1, 1.5),
        ("district", "S", "b", 1, 1, 6),
        ("state", None, None, 1, 1, 7),
        ("state", "S", None, 3, 2, 2),
    ]


def test_deduplicates_observations_across_merged_premise_codes(report):
    merged_rows = report(
        "merged_premise_prices", price_feed=MULTI_PREMISE_FEED, premise_lookup=PREMISES
    )
    assert merged_rows == [(1, 1, date(2024, 1, 1), 2, 1.5)]


def test_quarterly_volume_is_ordered_by_numeric_tenure(report):
    trades = [
        ("2020-03-31", "3", "10Y", "60"),
        ("2020-02-03", None, "10Y", "40"),
        ("2020-01-02", "0.00", "10Y", "999"),
        ("2020-04-01", "3", "3Y", "-"),
    ]
    records = history(
        *[make_quote(*trade[:3]) | {"tot_vol": trade[3]} for trade in trades],
        dataset=ISSUES,
    )
    assert report("quarterly_bond_volume", bond_records=records) == [
        (1, "10Y", date(2020, 1, 1), 200, 10, date(2020, 2, 3), 100, 2, 2),
        (1, "3Y", date(2020, 4, 1), 201, 3, date(2020, 4, 1), 0, None, 1),
    ]


def test_history_gaps_include_missing_weekdays_and_ignore_weekends(report):
    records = history(*[make_quote(f"2024-01-{day:02d}", "3") for day in (3, 5, 8, 16)])
    columns = ("first_day", "last_day", "weekdays")
    assert report("bond_history_gaps", *columns, bond_records=records) == [
        (date(2024, 1, 4), date(2024, 1, 4), 1),
        (date(2024, 1, 9), date(2024, 1, 15), 5),
    ]


def test_clean_prices_handle_long_maturities_and_negative_yields(report):
    bonds = [("a", "4", "4", 2300), ("b", "-20", "0", 2022), ("c", "1e-12", "10", 2022)]
    records = history(
        *[
            make_quote("2020-03-02", close, tenure)
            | {"coupon": coupon, "maturity_year": str(year), "maturity_month": "3"}
            for tenure, close, coupon, year in [*bonds, ("d", "-100", "1", 2022)]
        ]
    )
    columns = ("tenure", "clean_price", "modified_duration")
    assert report("bond_clean_prices", *columns, bond_records=records) == [
        ("a", 100, round((1 - 1.04**-280) / 0.04 / 1.04, 6)),
        ("b", 156.25, 2.5),
        ("c", 120, round(230 / 130, 6)),
        ("d", None, None),
    ]


def test_holding_return_is_negative_when_yield_rise_outweighs_carry(report):
    closes = [("2021-01-01", "25"), ("2022-01-01", "25"), ("2023-01-01", "100")]
    records = history(
        *[make_quote(*args, "24M") for args in [*closes, ("2023-01-01", "-100")]]
    )
    columns = ("trading_date", "factor", "growth", "peak_share")
    assert report("bond_holding_returns", *columns, bond_records=records) == [
        (date(2021, 1, 1), 1, 1, 1),
        (date(2022, 1, 1), 1.25, 1.25, 1),
        (date(2023, 1, 1), 0.6875, 0.859375, 0.6875),
    ]


def test_yield_rebound_baseline_weights_quotes_equally(report):
    closes = [
        ("2019-01-02", "1"),
        ("2019-01-03", "1"),
        ("2019-04-01", "4"),
        ("2022-01-03", "2"),
    ]
    new_tenure_quotes = [
        make_quote(day, "9", "5Y") for day in ("2022-01-03", "2023-01-03")
    ]
    records = history(*[make_quote(*args) for args in closes], *new_tenure_quotes)
    assert report(
        "yield_rebound", "quarter", "gap", "all_above", bond_records=records
    ) == [
        (date(2019, 1, 1), -1, False),
        (date(2019, 4, 1), 2, True),
        (date(2022, 1, 1), None, False),
        (date(2022, 1, 1), 0, False),
        (date(2023, 1, 1), None, None),
    ]


def test_inversion_is_matched_to_next_recession_signal_per_area(report):
    long_yields = {"2020-12-01": "2", "2020-12-02": "4", "2021-01-02": "2"}
    curves = [
        (make_quote(day, "3"), make_quote(day, close, "10Y"))
        for day, close in long_yields.items()
    ]
    assert report(
        "inversion_lead_times",
        *("start_date", "area_id", "signal_date", "lead_days"),
        bond_records=history(*[point for curve in curves for point in curve]),
        labour_force=make_monthly_rows(1, u_rate=[3] * 12 + [5, 5]),
        market_areas=[
            {"market_id": 1, "area_id": area_id} for area_id in (1, 1, 2, None)
        ],
    ) == [
        (date(2020, 12, 1), 1, date(2021, 1, 1), 31),
        (date(2020, 12, 1), 2, None, None),
        (date(2021, 1, 2), 1, None, None),
        (date(2021, 1, 2), 2, None, None),
    ]


def test_national_rate_is_weighted_by_area_labour_force(report):
    labour_rows = make_monthly_rows(1, lf=[300] * 12, lf_unemployed=[3] * 12)
    labour_rows += make_monthly_rows(2, lf=[100] * 12, lf_unemployed=[5] * 11 + [13])
    last_month = report("national_recession_signal", labour_force=labour_rows)[-1]
    assert last_month == (date(2020, 12, 1), 2, 4, 0.5, date(2020, 12, 1))
