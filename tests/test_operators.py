"""Tests for DataFrame operators on small handcrafted inputs."""

import math
from datetime import UTC, date, datetime, timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F

from macrotide import settings
from macrotide.operators import (
    dedup,
    histograms,
    joins,
    marks,
    rows,
    series,
    spines,
    statistics,
)
from macrotide.operators.components import (
    connected_components,
    connect_by_shared_attributes,
)
from macrotide.operators.ordering import OrderedGroups
from macrotide.operators.sizing import MAX_HOT_KEYS, fits_broadcast, repartition_scan
from tests.comparison import collect_sorted_rows

parametrize_plans = pytest.mark.parametrize("kind", ["ordinary", "large"])


def make_sequence_df(spark, values, data_type="double"):
    return spark.createDataFrame(list(enumerate(values)), f"seq long, x {data_type}")


def collect_values(df, column):
    return [value for _, value in collect_sorted_rows(df, "seq", column)]


@parametrize_plans
@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.usefixtures("everything_is_large")
def test_ordered_groups_match_python_reference(spark, kind, keys):
    rng = Random(0)
    data = [
        (n, rng.choice([None, None, "a", "b"]), rng.randint(-9, 9)) for n in range(90)
    ]

    def add_lag_and_lead(input_df, window):
        lag_col = F.lag("x", 3).over(window)
        lead_col = F.lead("x").over(window)
        return input_df.withColumns({"back": lag_col, "on": lead_col})

    df = spark.createDataFrame(data, "seq long, key string, x long")
    result_df = (
        OrderedGroups(keys, ["seq"], **{kind: df})
        .number("place")
        .running_sums(sum=F.col("x"))
        .max_before("high", F.col("x"))
        .with_neighbours(add_lag_and_lead, before=3, after=1)
        .with_totals(total=F.sum("x"))
        .rows()
    )

    expected = []
    for key in {row[1] for row in data} if keys else [None]:
        group_rows = [row for row in data if not keys or row[1] == key]
        xs = [row[2] for row in group_rows]
        columns = (
            accumulate(xs),
            [None, *accumulate(xs, max)],
            [None] * 3 + xs,
            [*xs[1:], None],
        )
        for row_number, (row, *derived) in enumerate(
            zip(group_rows, *columns), start=1
        ):
            expected.append((*row, row_number, *derived, sum(xs)))
    assert collect_sorted_rows(result_df) == sorted(expected)


@parametrize_plans
def test_null_value_ends_run(spark, kind):
    df = make_sequence_df(spark, [1.0, 1.0, None, 1.0, 2.0, 2.0, 1.0])
    runs_df = (
        OrderedGroups([], ["seq"], **{kind: df}).number_runs(F.col("x"), ["seq"]).rows()
    )
    assert collect_values(runs_df, "run_no") == [1, 1, 2, 3, 3, 4]
    assert collect_values(runs_df, "next_seq") == [1, 2, 4, 5, 6, None]


@parametrize_plans
def test_running_sums_ignore_nulls(spark, kind):
    df = make_sequence_df(spark, [None, 2, *[None] * 30, 3, *[None] * 7], "long")
    sums_df = (
        OrderedGroups([], ["seq"], **{kind: df}).running_sums(sum=F.col("x")).rows()
    )
    assert collect_values(sums_df, "sum") == [None, *[2] * 31, *[5] * 8]


@pytest.fixture
def skewed(spark, configure):
    """Return 90,000 rows, with a third on one hot key that exceeds the group size limit."""
    configure(settings.MAX_GROUP_ROWS_KEY, 10_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 3000)
    return spark.range(90_000, numPartitions=8).withColumn("key", key)


def count_hot_key_tasks(df):
    collected_rows = df.withColumn("task", F.spark_partition_id()).collect()
    return len({row.task for row in collected_rows if row.key == 0})


def test_only_skewed_group_is_split_across_tasks(skewed):
    assert (
        OrderedGroups.measured(skewed.where("key > 0"), ["key"], ["id"]).large is None
    )
    groups = OrderedGroups.measured(skewed, ["key"], ["id"])
    assert (groups.ordinary.count(), groups.large.count()) == (60_000, 30_000)

    unsplit_df = OrderedGroups.bounded(skewed, ["key"], ["id"]).number("v").rows()
    split_df = groups.number("v").rows()
    assert count_hot_key_tasks(unsplit_df) == 1 and count_hot_key_tasks(split_df) > 1
    assert collect_sorted_rows(split_df) == collect_sorted_rows(unsplit_df)


def test_large_lookup_is_salted_instead_of_broadcast(spark, skewed, configure):
    lookup_df = spark.range(2000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("v")
    )
    assert joins.LookupJoin.choose(skewed, lookup_df, ["key"]).broadcast
    configure(settings.MAX_BROADCAST_BYTES_KEY, 1000)
    salted_df = joins.join_lookup(skewed, lookup_df, ["key"])
    assert count_hot_key_tasks(salted_df) > 2
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", "left")
    )


def test_unlisted_hot_keys_are_salted_when_hot_key_list_is_full(spark, skewed):
    lookup_df = spark.range(2000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("v")
    )
    lookup_join = joins.LookupJoin(["key"], broadcast=False, hot=range(MAX_HOT_KEYS))
    salted_df = lookup_join.apply(skewed, lookup_df)
    assert count_hot_key_tasks(salted_df) > 2 and salted_df.count() == 90_000


def test_iterative_job_keeps_only_latest_checkpoint(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", tmp_path)
    edges_df = spark.range(20).withColumn("next", F.col("id") + 1)
    assert collect_sorted_rows(connected_components(edges_df, "id", "next")) == [
        (n, 0) for n in range(1, 21)
    ]
    assert len(list(tmp_path.iterdir())) == 1


def test_string_length_counts_towards_broadcast_limit(spark, configure):
    configure(settings.MAX_BROADCAST_BYTES_KEY, 1000)
    assert fits_broadcast(make_sequence_df(spark, ["short", None], "string"))
    assert not fits_broadcast(make_sequence_df(spark, ["x" * 1000], "string"))
    assert not fits_broadcast(make_sequence_df(spark, [["x" * 1000]], "array<string>"))


def test_scan_is_repartitioned_only_when_it_has_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_scan(partitioned_df, "id") is partitioned_df
    assert (
        repartition_scan(spark.range(100, numPartitions=1), "id").rdd.getNumPartitions()
        == parallelism
    )


def test_aligned_difference_keeps_keys_from_both_sides(spark):
    left_df = make_sequence_df(spark, [5.0, None])
    right_df = make_sequence_df(spark, [3.0, 1.0, 1.0])
    assert collect_sorted_rows(
        joins.aligned_difference(left_df, right_df, ["seq"], ["x"])
    ) == [
        (0, True, True, 2.0),
        (1, True, True, None),
        (2, False, True, None),
    ]


def test_deduplication_uses_arrival_order_not_value(spark):
    data = [(3, "a", 4.0), (1, "a", None), (2, None, 5.0), (4, None, 5.0)]
    df = spark.createDataFrame(data, "seq long, key string, x double")
    first_df = dedup.dedup_first(df, ["key"], count_as="copies")
    assert collect_sorted_rows(first_df, "seq", "x", "copies") == [
        (1, None, 2),
        (2, 5.0, 2),
    ]
    assert collect_sorted_rows(dedup.dedup_last(df, ["key"]), "seq", "x") == [
        (3, 4.0),
        (4, 5.0),
    ]
    assert collect_sorted_rows(
        dedup.top_n_per_key(df, ["key"], [F.desc("seq")]), "seq"
    ) == [(3,), (4,)]


def test_distinct_rows_and_values_compare_exact_strings(spark):
    df = make_sequence_df(spark, ["3.50", None, "3.5", "3.50", None], "string")
    assert collect_values(dedup.distinct_rows(df), "x") == ["3.50", None, "3.5"]
    distinct_df = statistics.list_distinct_values(df, "x")
    sorted_rows = collect_sorted_rows(distinct_df, "position", "x", "row_count")
    assert sorted_rows == [(1, "3.50", 2), (2, None, 2), (3, "3.5", 1)]


def test_strict_cast_fails_only_on_invalid_values(spark):
    df = make_sequence_df(spark, ["1.5", "NaN", None, "", "-"], "string")
    column_types = {"x": "number"}
    assert collect_values(
        rows.find_cast_failures(df, column_types, "seq"), "value"
    ) == ["", "-"]
    typed_df = rows.cast_columns(df.where(rows.is_castable(column_types)), column_types)
    assert collect_values(typed_df, "x") == [1.5, None, None]
    with pytest.raises(SparkRuntimeException, match="x is no number"):
        rows.cast_columns(df, column_types).collect()


def test_float_lookup_keys_are_cast_to_integers(spark):
    cleaned_df = rows.clean_lookup_keys(
        make_sequence_df(spark, [7.0, math.nan, None]), "x"
    )
    assert (cleaned_df.dtypes[1], collect_sorted_rows(cleaned_df)) == (
        ("x", "bigint"),
        [(0, 7)],
    )
    with pytest.raises(SparkRuntimeException, match="no whole number"):
        rows.clean_lookup_keys(make_sequence_df(spark, [7.5]), "x").collect()


def test_watermark_filter_keeps_rows_at_least_one_second_later(spark):
    timestamps = [
        datetime(2024, 3, 10) + timedelta(seconds=offset) for offset in (-1, 0, 0.9, 1)
    ]
    df = make_sequence_df(spark, [*timestamps, None], "timestamp_ntz")
    assert (
        collect_values(rows.filter_after_watermark(df, "x", date(2024, 3, 10)), "x")
        == timestamps[3:]
    )
    assert collect_values(rows.filter_after_watermark(df, "x", None), "x") == timestamps


def test_event_window_bounds_are_inclusive(spark):
    event_date = date(2013, 5, 8)
    df = make_sequence_df(
        spark, [event_date + timedelta(days) for days in (-8, -7, 0, 7, 8)], "date"
    )
    assert collect_values(rows.event_window(df, "x", event_date), "day_offset") == [
        -7,
        0,
        7,
    ]


def test_date_spines_are_inclusive_and_empty_for_reversed_range(spark):
    single_row_df = spark.range(1)
    start = F.lit(date(2024, 1, 31))
    end = F.lit(date(2024, 3, 1))
    months = collect_sorted_rows(spines.month_spine(single_row_df, start, end), "month")
    assert months == [(date(2024, month, 1),) for month in (1, 2, 3)]
    assert spines.day_spine(single_row_df, start, end).count() == 31
    assert spines.month_spine(single_row_df, end, start).isEmpty()
    assert spines.day_spine(single_row_df, end, start).isEmpty()


def apply_window_expression(df, build_expression):
    return df.withColumn("y", build_expression(Window.orderBy("seq")))


def test_rolling_mean_requires_full_window_without_nulls(spark):
    df = make_sequence_df(spark, [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0])
    means_df = apply_window_expression(
        df, lambda window: series.rolling_mean(F.col("x"), window, 3)
    )
    assert collect_values(means_df, "y") == [None, None, 2.0, None, None, None, 6.0]


def test_sahm_threshold_crossing_is_inclusive_and_ignores_nan(spark):
    df = make_sequence_df(spark, [3.0] * 12 + [4.5, 4.5, 6.0])
    signal_df = apply_window_expression(
        df, lambda window: series.sahm_indicator(F.col("x"), window)
    )
    assert collect_values(signal_df, "y") == [None] * 11 + [0.0, 0.375, 0.75, 1.5]
    crossings_df = series.find_first_crossings(
        signal_df, "y", ["seq"], [0.5, 0.75, 1, 2]
    )
    assert collect_sorted_rows(crossings_df, "threshold", "seq") == [
        (0.5, 13),
        (0.75, 13),
        (1.0, 14),
    ]
    assert series.find_first_crossings(
        make_sequence_df(spark, [0.0, math.nan]), "x", ["seq"], [0.5]
    ).isEmpty()


@pytest.mark.parametrize("length", [1, 7])
def test_rolling_min_max_matches_brute_force(spark, length):
    rng = Random(2)
    data = {day: rng.random() for day in range(-40, 40) if rng.random() < 0.6}
    df = spark.createDataFrame(data.items(), "day int, x double")
    frames = {
        end: [x for day, x in data.items() if end - length < day <= end] for end in data
    }
    min_max_df = series.add_rolling_min_max(df, "x", "day", length, [])
    assert collect_sorted_rows(min_max_df, "day", "low", "high") == [
        (day, min(frame), max(frame)) for day, frame in frames.items()
    ]


def test_quartiles_interpolate_and_skip_nulls(spark):
    summary = statistics.describe(
        make_sequence_df(spark, [4.0, 1.0, None, 3.0, 2.0]), "x"
    ).first()
    assert tuple(summary) == pytest.approx(
        (4, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4)
    )
    assert statistics.describe(make_sequence_df(spark, [None]), "x").first() == (
        0,
        *[None] * 7,
    )
    assert statistics.describe(make_sequence_df(spark, [0.1]), "x").first() == (
        1,
        0.1,
        None,
        *[0.1] * 5,
    )


def test_correlation_is_pairwise_and_null_for_constant_column(spark):
    data = [(1, 2), (2, 4), (3, 7), (None, 100), (9, None)]
    df = spark.createDataFrame(data, "a int, b int").withColumn("flat", F.lit(0.1))
    matrix_df = statistics.correlation_matrix(df, df.columns)
    cells = {row[:2]: row[2:] for row in collect_sorted_rows(matrix_df)}
    assert len(cells) == 9
    assert cells["a", "b"] == cells["b", "a"] == (3, pytest.approx(0.993399))
    assert cells["a", "flat"] == (4, None)


def test_histogram_includes_last_bin_edge_and_widens_constant_range(spark):
    counts_df = histograms.histogram(
        make_sequence_df(spark, [0.0, 0.3, 1.0, math.inf, None]), "x"
    )
    assert [n for _, n in collect_sorted_rows(counts_df, "bin", "n")] == [
        1,
        0,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    constant_counts_df = histograms.histogram(
        make_sequence_df(spark, [2.0, 2.0]), "x", bins=2
    )
    assert collect_sorted_rows(constant_counts_df) == [
        (0, 1.5, 2.0, 0),
        (1, 2.0, 2.5, 2),
    ]


def test_histogram_2d_includes_empty_bins_and_ignores_out_of_range_points(spark):
    points = [
        (0, 0.0),
        (25, 0.5),
        (50, 1.0),
        (51, 0.0),
        (-1, 0.0),
        (None, 0.0),
        (0, math.nan),
    ]
    df = spark.createDataFrame(points, "a int, b double")
    counts_df = histograms.histogram_2d(df, "a", "b", [0, 25, 50], [0.0, 0.5, 1.0])
    assert collect_sorted_rows(counts_df) == [
        (0, 0.0, 1),
        (0, 0.5, 0),
        (25, 0.0, 0),
        (25, 0.5, 2),
    ]


def test_long_shuffled_chain_and_hub_form_two_components(spark):
    chain = Random(3).sample(range(200), 200)
    attributes = [
        (node, f"link {index + step}")
        for index, node in enumerate(chain)
        for step in (0, 1)
    ]
    attributes += [(node, "hub") for node in range(1000, 1300)] + [(5000, "alone")]
    df = spark.createDataFrame(attributes, "node long, trait string")
    roots_df = connect_by_shared_attributes(df, "node", ["trait"])
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in range(1001, 1300)
    ]
    assert collect_sorted_rows(roots_df) == expected


def test_table_becomes_stale_at_local_midnight(spark):
    watermarks_df = spark.createDataFrame(
        [("t", "2024-03-10")], "tablename string, latest_date string"
    )
    check_times = [
        datetime(2024, 3, 10, 15, 59, tzinfo=UTC),
        datetime(2024, 3, 10, 16, tzinfo=UTC),
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(
            marks.check_staleness(watermarks_df, check_times)
        )
    ] == [False, True]
    with pytest.raises(ValueError, match="no time zone"):
        marks.to_local_date(datetime(2024, 3, 10))
