"""Savings fund returns. Each fund has one rate per year, which bounds its window partition size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrotide.functions.numbers import is_positive, percent_change, rounded
from macrotide.operators.dedup import dedup_last
from macrotide.operators.joins import join_lookup
from macrotide.operators.rows import filter_by_values
from macrotide.operators.statistics import count_distinct_values, add_cumulative_counts
from macrotide.plans.bonds.records import get_priced_records
from macrotide.scratch import materialize
from macrotide.sources.datasets import (
    DIVIDEND_RECORD_SCHEMA,
    SECURITIES,
    dataset_path,
    read_dataset,
)
from macrotide.sources.envelopes import (
    explode_envelope_records,
    explode_sources,
    parse_envelopes,
    read_documents,
)

_VALID_YEAR_RANGE = (1, 9999)

# Enough iterations for any log-space bracket to converge to double precision.
_BISECTION_ITERATIONS = 64


def extract_yearly_rates(documents: DataFrame) -> DataFrame:
    """Extract the ``rate`` (dividend plus bonus) from the last valid record per file and ``year``."""
    records = explode_envelope_records(
        parse_envelopes(documents, DIVIDEND_RECORD_SCHEMA), "file_name"
    )
    valid_records = records.where(
        F.col("year").between(*_VALID_YEAR_RANGE) & F.col("dividend").isNotNull()
    )
    rate = (F.col("dividend") + F.coalesce("bonus", F.lit(0.0))).alias("rate")
    rates = valid_records.select(
        "file_name", F.col("year").cast("int"), "record_no", rate
    )
    return dedup_last(rates, ["file_name", "year"], "record_no").drop("record_no")


def _rank_rates_by_year(rates: DataFrame) -> DataFrame:
    """Rank the distinct rates within each year, avoiding a single-task sort of a year's funds."""
    cumulative_counts = add_cumulative_counts(
        count_distinct_values(rates, "rate", ["year"], sized_on=rates)
    ).rows()
    return cumulative_counts.select(
        "year", "rate", (F.col("n") - F.col("reached") + 1).alias("year_rank")
    )


def compute_compound_growth(rates: DataFrame) -> DataFrame:
    """Compute the cumulative growth factor, annualised return and rank per fund and year."""
    rates = materialize(rates.withColumn("rate", rounded(F.col("rate"))))
    fund_window = Window.partitionBy("file_name").orderBy("year")
    growth = F.col("growth")
    annualised_pct = F.when(
        growth > 0, percent_change(F.pow(growth, 1 / F.col("years")))
    )
    return (
        join_lookup(rates, _rank_rates_by_year(rates), ["year", "rate"], "inner")
        .withColumn("years", F.row_number().over(fund_window))
        .withColumn("growth", F.product(1 + F.col("rate") / 100).over(fund_window))
        .withColumn("annualised_pct", rounded(annualised_pct))
        .select(
            "file_name",
            "year",
            "rate",
            "years",
            "growth",
            "annualised_pct",
            "year_rank",
        )
    )


def _solve_equivalent_factor(balance: Column, years: Column) -> Column:
    """Solve x + x^2 + ... + x^years = balance for x > 0, by bisection on log(x).

    The sum lies between ``years * x`` and ``years * x^years``, which brackets the root.
    """

    def make_bounds(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    def midpoint(bounds: Column) -> Column:
        return (bounds["low"] + bounds["high"]) / 2

    def bisect_step(bounds: Column, _: Column) -> Column:
        log_x = midpoint(bounds)
        total = F.coalesce(
            F.try_divide(F.expm1(years * log_x), -F.expm1(-log_x)), years
        )
        too_low = total < balance
        return F.when(too_low, make_bounds(log_x, bounds["high"])).otherwise(
            make_bounds(bounds["low"], log_x)
        )

    log_mean = F.log(balance / years)
    initial_bounds = make_bounds(
        F.least(log_mean, log_mean / years), F.greatest(log_mean, log_mean / years)
    )
    log_root = F.aggregate(
        F.array_repeat(F.lit(0), _BISECTION_ITERATIONS),
        initial_bounds,
        bisect_step,
        midpoint,
    )
    return F.when(balance > 0, F.exp(log_root))


def compute_savings_return(rates: DataFrame) -> DataFrame:
    """Compute the ``balance`` from depositing 1 a year, and the equivalent constant growth factor."""
    sorted_rates = F.sort_array(F.collect_list(F.struct("year", "rate")))
    balance = F.aggregate(
        sorted_rates, F.lit(0.0), lambda acc, x: (acc + 1) * (1 + x["rate"] / 100)
    )
    balances = rates.groupBy("file_name").agg(
        F.count("*").cast("int").alias("years"), balance.alias("balance")
    )
    return balances.withColumn(
        "yearly_factor", _solve_equivalent_factor(F.col("balance"), F.col("years"))
    )


def compute_yearly_price_factors(price_feed: DataFrame) -> DataFrame:
    """Compute each year's geometric mean of the items' year-on-year mean price ratios."""
    valid_prices = price_feed.where(
        F.col("date").isNotNull() & F.col("item_code").isNotNull()
    )
    yearly_means = (
        valid_prices.where(is_positive(F.col("price")))
        .groupBy("item_code", F.year("date").alias("year"))
        .agg(F.avg("price").alias("price"))
    )
    prior_year_window = (
        Window.partitionBy("item_code").orderBy("year").rangeBetween(-1, -1)
    )
    ratios = yearly_means.withColumn(
        "ratio", F.col("price") / F.first("price").over(prior_year_window)
    )
    return ratios.groupBy("year").agg(
        F.exp(F.avg(F.log("ratio"))).alias("price_factor")
    )


def compute_real_returns(
    rates: DataFrame, price_feed: DataFrame, bond_records: DataFrame
) -> DataFrame:
    """Compute returns net of retail inflation and in excess of the ten-year government yield."""
    ten_year_quotes = get_priced_records(
        filter_by_values(bond_records, dataset=SECURITIES, tenure="10Y")
    )
    yields = ten_year_quotes.groupBy(F.year("trading_date").alias("year")).agg(
        F.avg("tra_yie_close").alias("bond_yield")
    )
    # Safe to broadcast: at most one row per year from 1 to 9999, regardless of input size.
    benchmarks = compute_yearly_price_factors(price_feed).join(yields, "year", "full")
    benchmarks = F.broadcast(
        benchmarks.where(F.col("year").between(*_VALID_YEAR_RANGE))
    )

    rate = F.col("rate")
    price_factor = F.col("price_factor")
    bond_yield = F.col("bond_yield")
    metrics = {
        "rate": rate,
        "inflation_pct": percent_change(price_factor),
        "bond_yield": bond_yield,
        "real_pct": (100 + rate) / price_factor - 100,
        "excess_pct": rate - bond_yield,
    }
    return rates.join(benchmarks, "year", "left").select(
        "file_name",
        "year",
        *[rounded(metric).alias(name) for name, metric in metrics.items()]
    )


def extract_provenance(documents: DataFrame) -> DataFrame:
    """Return one row per data source listed in a file, with the file's record count."""
    envelopes = parse_envelopes(documents, DIVIDEND_RECORD_SCHEMA)
    record_count = F.coalesce(F.array_size("data"), F.lit(0)).alias("record_count")
    return explode_sources(
        envelopes, F.col("meta.data_sources"), "file_name", record_count
    ).select(
        "file_name",
        "source_no",
        "name",
        "url",
        "date_collected",
        "notes",
        "record_count",
    )


def _read_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, dataset_path(data_dir, "fund_files"))


def read_envelope_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data sources of each fund file."""
    return extract_provenance(_read_funds(spark, data_dir))


def fund_compound_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each fund's payouts over time and rank the funds within each year."""
    return compute_compound_growth(extract_yearly_rates(_read_funds(spark, data_dir)))


def fund_savings_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's money-weighted annual return, assuming equal yearly deposits."""
    return compute_savings_return(extract_yearly_rates(_read_funds(spark, data_dir)))


def fund_real_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fund's yearly payout with retail inflation and the ten-year government yield."""
    return compute_real_returns(
        extract_yearly_rates(_read_funds(spark, data_dir)),
        read_dataset(spark, data_dir, "price_feed"),
        read_dataset(spark, data_dir, "bond_records"),
    )
