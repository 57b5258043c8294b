"""Price history per premise and item: price spells, month-end panels and change frequency."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from macrotide.functions.numbers import percent_change, rounded
from macrotide.operators.spines import month_spine
from macrotide.plans.prices.observations import SERIES_KEY, get_observations_by_series
from macrotide.settings import REPORTING_DATE
from macrotide.sources.datasets import read_dataset


def build_price_spells(feed: DataFrame) -> DataFrame:
    """Return one row per run of consecutive observations of a series at the same price.

    A spell is valid from ``valid_from`` until ``valid_to``, the start of the next spell.
    ``last_seen`` is the date of its latest observation.
    """
    runs = get_observations_by_series(feed).number_runs(F.col("price"), peek=["date"])
    return runs.aggregate(
        F.min("date").alias("valid_from"),
        F.max_by("next_date", "date").alias("valid_to"),
        F.max("date").alias("last_seen"),
        F.min("price").alias("price"),
        F.count("*").alias("observations"),
        per=["run_no"],
    ).drop("run_no")


def build_month_end_panel(
    feed: DataFrame, today: date, max_age_days: int = 90
) -> DataFrame:
    """Forward-fill each series' price to every month end up to ``today``.

    Prices expire after ``max_age_days``. To avoid a calendar join, each observation is exploded
    into the few month ends that fall before it is superseded or expires.
    """

    def add_next_day(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("next_day", F.lead("date").over(window).cast("date"))

    day = F.col("date").cast("date")
    last_valid = F.least(
        F.date_sub("next_day", 1), F.date_add(day, max_age_days), F.lit(today)
    )
    valid_at_month_end = (
        get_observations_by_series(feed)
        .with_neighbours(add_next_day, after=1)
        .rows()
        .withColumn("last_valid", last_valid)
        .where(F.last_day(day) <= F.col("last_valid"))
    )
    last_complete_month = F.add_months(F.date_add("last_valid", 1), -1)
    month_end = F.last_day("month")
    return month_spine(valid_at_month_end, day, last_complete_month).select(
        *SERIES_KEY,
        month_end.alias("month_end"),
        "price",
        F.datediff(month_end, day).alias("age_days")
    )


def compute_change_frequency(feed: DataFrame) -> DataFrame:
    """Compute the count and mean size of price increases and decreases per item and month.

    Each observation is compared with the previous one in its series. This separates inflation
    caused by more frequent increases from inflation caused by larger ones.
    """

    def add_ratio(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("ratio", F.col("price") / F.lag("price").over(window))

    def mean_change_pct(condition: Column) -> Column:
        return rounded(percent_change(F.avg(F.when(condition, F.col("ratio")))))

    revisits = (
        get_observations_by_series(feed)
        .with_neighbours(add_ratio, before=1)
        .rows()
        .dropna()
    )
    is_increase = F.col("ratio") > 1
    is_decrease = F.col("ratio") < 1
    return revisits.groupBy("item_code", "month").agg(
        F.count("*").alias("revisits"),
        F.count_if(is_increase).alias("rises"),
        F.count_if(is_decrease).alias("cuts"),
        mean_change_pct(is_increase).alias("mean_rise_pct"),
        mean_change_pct(is_decrease).alias("mean_cut_pct"),
    )


def price_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price stickiness per item and month from price changes between premise visits."""
    return compute_change_frequency(read_dataset(spark, data_dir, "price_feed"))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the price history of each premise and item into intervals of constant price."""
    return build_price_spells(read_dataset(spark, data_dir, "price_feed"))


def month_end_price_panel(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Resample irregular observations into a panel of the last known price at each month end."""
    return build_month_end_panel(read_dataset(spark, data_dir, "price_feed"), today)
