"""Tests for shuffle partition sizing by row count and for skewed key handling."""

from macrotide import settings
from macrotide.operators.dedup import reduce_by_key
from macrotide.operators.sizing import estimate_num_partitions
from tests.comparison import plan_text, collect_sorted_rows


def test_rows_per_partition_are_bounded(spark):
    assert estimate_num_partitions(spark, 0) > 0
    assert all(
        10**exponent / estimate_num_partitions(spark, 10**exponent) <= 4_000_000
        for exponent in range(13)
    )


def test_skewed_keys_are_reduced_separately_with_same_result(spark, configure):
    configure(settings.MAX_GROUP_ROWS_KEY, 10)
    skewed_df = spark.range(60).selectExpr("CASE WHEN id < 4 THEN id % 3 END AS key")
    counts_df = reduce_by_key(skewed_df, ["key"], lambda df: df.groupBy("key").count())
    assert "Union" in plan_text(counts_df)
    assert collect_sorted_rows(counts_df) == [(None, 56), (0, 2), (1, 1), (2, 1)]
