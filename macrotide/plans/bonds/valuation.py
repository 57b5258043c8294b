"""Coupon bond valuation: clean prices and interest-rate risk derived from quoted yields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.functions.numbers import rounded
from macrotide.operators.dedup import dedup_last
from macrotide.operators.rows import filter_by_values
from macrotide.plans.bonds.records import (
    QUOTE_KEY,
    get_priced_records,
    add_maturity_features,
)
from macrotide.sources.datasets import SECURITIES, read_dataset

_FACE_VALUE = 100

# When |yield * years| is below this, the closed form suffers from catastrophic cancellation.
_NEAR_ZERO_DISCOUNT_THRESHOLD = 1e-5


def compute_valuations(records: DataFrame) -> DataFrame:
    """Compute each quote's ``clean_price`` per 100 of face value and its ``modified_duration``.

    As in the maturity features, a bond pays annually in its maturity month, and time is measured
    in whole months. Both metrics are null unless the quote has a non-negative coupon, a yield above
    -100% and non-negative months to maturity. The cash flow sums are geometric series, so they are
    evaluated in closed form, in constant time per quote.
    """
    quotes = add_maturity_features(
        get_priced_records(filter_by_values(records, dataset=SECURITIES))
    )
    coupon = F.col("coupon")
    months = F.col("remaining_months")
    rate = F.col("tra_yie_close") / 100
    is_valid = (coupon >= 0) & (rate > -1) & (months >= 0)

    # Discount to the next payment, which is ``years_to_next`` away and followed by ``periods`` more.
    years_to_next = months % 12 / 12
    periods = F.col("remaining_annual_payments") - 1
    discount = F.col("discount")
    annuity = F.col("annuity")
    value_at_next = coupon * (1 + annuity) + _FACE_VALUE * discount
    time_weighted_coupons = coupon * F.when(
        F.abs(rate * periods) < _NEAR_ZERO_DISCOUNT_THRESHOLD,
        periods * (periods + 1) / 2 * (1 - rate * (2 * periods + 1) / 3),
    ).otherwise(F.try_divide((1 + rate) * annuity - periods * discount, rate))
    macaulay_duration = years_to_next + F.try_divide(
        time_weighted_coupons + periods * _FACE_VALUE * discount, value_at_next
    )

    metrics = {
        "clean_price": value_at_next * F.pow(1 + rate, -years_to_next)
        - coupon * (1 - years_to_next),
        "modified_duration": F.try_divide(macaulay_duration, 1 + rate),
    }
    log_discount = -periods * F.log1p(rate)
    return (
        dedup_last(quotes, QUOTE_KEY)
        .withColumn("discount", F.exp(log_discount))
        .withColumn(
            "annuity", F.coalesce(F.try_divide(-F.expm1(log_discount), rate), periods)
        )
        .select(
            "market_id",
            "tenure",
            "trading_date",
            "coupon",
            "tra_yie_close",
            "remaining_months",
            *[
                F.when(is_valid, rounded(metric)).alias(name)
                for name, metric in metrics.items()
            ],
        )
    )


def bond_clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clean price and modified duration of each government security quote."""
    return compute_valuations(read_dataset(spark, data_dir, "bond_records"))
