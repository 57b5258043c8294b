"""Tests for the physical plan properties that determine how the reports scale."""

import re

import pytest

from macrotide import settings
from macrotide.reports import REPORTS
from tests.comparison import plan_text
from tests.inputs import make_quote, make_raw_df


@pytest.fixture
def plan_of(spark, sample_dir, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(report_name):
        REPORTS[report_name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("bond_event_window", 0),
        ("validate_bond_text", 0),
        ("dedup_prices_first", 1),
        ("price_spells", 1),
        ("month_end_price_panel", 1),
        ("recession_signal", 1),
        ("recession_episodes", 1),
        ("bond_correlation_matrix", 1),
        ("bond_quote_revisions", 1),
        ("yield_curve_by_day", 1),
        ("issue_security_spread", 2),
        ("rolling_yield_volatility", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("SinglePartition|Python|Pandas|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("bond_event_window")
    assert "EqualTo(dataset,investment_issues)" in plan and "EqualTo(tenure,3Y)" in plan
    assert "maturity_year" not in plan
    pruned_schema = "struct<seq:bigint,area_id:bigint,date:date,u_rate:double>"
    assert pruned_schema in plan_of("classic_sahm_rule")


def test_price_deduplication_partially_aggregates_before_shuffle(plan_of):
    pre_shuffle_plan = plan_of("dedup_prices_first").partition("Exchange ")[2]
    assert "HashAggregate" in pre_shuffle_plan and "source_file" not in pre_shuffle_plan


def test_cheapest_premises_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan_of("cheapest_premises"))


def test_lookups_are_broadcast_only_when_small(plan_of, request):
    assert plan_of("enrich_prices").count("BroadcastHashJoin") == 2
    request.getfixturevalue("everything_is_large")
    assert "Broadcast" not in plan_of("enrich_prices")


@pytest.mark.parametrize(
    "name", ["rolling_yield_volatility", "yield_shock_windows", "verify_daily_change"]
)
def test_window_partition_count_scales_with_quote_count(spark, configure, name):
    configure(settings.TASK_ROWS_KEY, 2)
    base_record = {"dataset": "investment_issues", **make_quote("2024-01-02", "3.5")}
    for count in (300, 400):
        records = [
            {"seq": index, "market_id": index, **base_record} for index in range(count)
        ]
        report_df = REPORTS[name](
            spark, {"bond_records": make_raw_df(spark, "bond_records", records)}
        )
        assert re.search(
            rf"Exchange .* tenure#\d+, {count // 2}\)", plan_text(report_df)
        )
