"""Approximate distinct premise counts per item, using mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide import scratch
from macrotide.functions.dates import truncate_to_month
from macrotide.plans.prices.observations import drop_null_keys
from macrotide.sinks.snapshots import SnapshotTable
from macrotide.sources.datasets import read_dataset, build_schema

SKETCH_SCHEMA = build_schema(
    item_code="long", month="date", row_count="long", premises="binary"
)

# 2**14 registers give a standard error of 0.8% and use at most 16 KB, regardless of cardinality.
_HLL_LG_CONFIG_K = 14


def build_monthly_sketches(feed: DataFrame) -> DataFrame:
    """Return the exact row count and a HyperLogLog sketch of premise codes per item and month."""
    by_item_month = drop_null_keys(feed).groupBy(
        "item_code", truncate_to_month(F.col("date")).alias("month")
    )
    return by_item_month.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("premise_code", _HLL_LG_CONFIG_K).alias("premises"),
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and yearly distinct premise counts from the monthly sketches.

    Yearly estimates use the union of the sketches, so each premise counts once per year.
    """

    def select_estimates(df: DataFrame, grain: str, period_start: Column) -> DataFrame:
        return df.select(
            F.lit(grain).alias("grain"),
            "item_code",
            period_start.alias("period_start"),
            "row_count",
            F.hll_sketch_estimate("premises").alias("premises"),
        )

    yearly_sketches = sketches.groupBy(
        "item_code", F.trunc("month", "year").alias("year")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("premises").alias("premises"),
    )
    return select_estimates(sketches, "month", F.col("month")).unionByName(
        select_estimates(yearly_sketches, "year", F.col("year"))
    )


def approx_premise_coverage(
    spark: SparkSession, data_dir: str, sketch_location: str | None = None
) -> DataFrame:
    """Estimate the number of distinct premises per item, by month and by year.

    The monthly sketches are written to ``sketch_location``, which defaults to a scratch directory.
    """
    location = sketch_location or scratch.new_folder(spark, "sketches")
    sketch_table = SnapshotTable(spark, location, SKETCH_SCHEMA)
    sketch_table.replace(
        build_monthly_sketches(read_dataset(spark, data_dir, "price_feed"))
    )
    return estimate_coverage(sketch_table.read())
