"""Compact a partitioned table by merging small files and removing duplicate rows."""

import logging
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.operators.dedup import reduce_by_key
from macrotide.operators.sizing import estimate_num_partitions
from macrotide.scratch import materialize
from macrotide.sinks.parquet import MAX_FILE_ROWS
from macrotide.sinks.partitioning import partition_key_to_string
from macrotide.sinks.tables import FILE_COLUMN, Table

log = logging.getLogger(__name__)

# Rows are assigned to files by hash, so multi-file partitions leave headroom for uneven sizes.
_TARGET_FILL_RATIO = 0.9


def _compute_partition_stats(
    table: Table,
    key: Sequence[str],
    compare_columns: Sequence[str],
    partition_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Count ``rows``, ``files``, ``repeated_keys`` and ``distinct_rows`` per ``partition``.

    Rows are compared on ``key`` and ``compare_columns``. ``conflicts`` counts the keys that have
    more than one distinct row.
    """
    partitioning = table.spec.partitioning
    partition = partition_key_to_string(partitioning.key()).alias("partition")
    stored = table.read_with_files(partition_keys)
    columns = list(dict.fromkeys([*key, partitioning.field, *compare_columns]))

    def count_versions(df: DataFrame) -> DataFrame:
        versions = df.groupBy(*columns).agg(F.count("*").alias("all copies"))
        return versions.groupBy(partition, *key).agg(
            F.sum("all copies").alias("all copies"), F.count("*").alias("all versions")
        )

    key_counts = reduce_by_key(stored.select(*columns), key, count_versions)
    row_counts = key_counts.groupBy("partition").agg(
        F.sum("all copies").alias("rows"),
        F.count_if(F.col("all copies") > 1).alias("repeated_keys"),
        F.sum("all versions").alias("distinct_rows"),
        F.count_if(F.col("all versions") > 1).alias("conflicts"),
    )
    # Each file belongs to a single partition, so any of its rows identifies that partition.
    files = stored.groupBy(FILE_COLUMN).agg(
        F.first(partitioning.field).alias(partitioning.field)
    )
    file_counts = files.groupBy(partition).agg(F.count("*").alias("files"))
    return materialize(row_counts.join(file_counts, "partition"))


def _target_file_count(row_count: int, max_file_rows: int) -> int:
    return (
        1
        if row_count <= max_file_rows
        else math.ceil(row_count / (_TARGET_FILL_RATIO * max_file_rows))
    )


def _deduplicate_by_output_file(
    table: Table, target_file_counts: dict[str, int], row_count: int
) -> DataFrame:
    """Deduplicate the given partitions, colocating each output file's rows in one task.

    Duplicates hash to the same file, so a single shuffle handles deduplication and file layout.
    """
    columns = table.spec.schema.names
    file_counts = list(target_file_counts.values())

    def lookup_by_partition(values: list[int]) -> Column:
        by_partition = F.map_from_arrays(F.lit(list(target_file_counts)), F.lit(values))
        return by_partition[partition_key_to_string(table.spec.partitioning.key())]

    *offsets, total_files = accumulate(file_counts, initial=0)
    file_id = lookup_by_partition(offsets) + F.pmod(
        F.xxhash64(*columns), lookup_by_partition(file_counts)
    )
    df = table.read_with_files(target_file_counts).select(
        *columns, file_id.cast("int").alias("new file")
    )
    num_tasks = min(total_files, estimate_num_partitions(table.spark, row_count))
    return df.repartitionById(num_tasks, F.col("new file")).distinct().drop("new file")


def compact_table(
    table: Table, key: Sequence[str], max_file_rows: int = MAX_FILE_ROWS
) -> DataFrame:
    """Atomically rewrite the partitions that contain duplicate rows or too many files.

    Rows that share the natural ``key`` but differ in other columns are all kept, and their keys are
    counted as ``conflicts``. Returns the conflict count for each ``partition``, with its row and
    file counts before and after compaction.
    """
    partitioning = table.spec.partitioning
    columns = table.spec.schema.names
    if partitioning is None:
        raise ValueError(f"table {table.spec.name} is not partitioned")
    stats_before = _compute_partition_stats(table, key, columns)
    target_file_counts, rows_to_rewrite = {}, 0
    for stats in stats_before.collect():
        target_files = _target_file_count(stats.distinct_rows, max_file_rows)
        if stats.distinct_rows < stats.rows or target_files < stats.files:
            target_file_counts[stats.partition] = target_files
            rows_to_rewrite += stats.rows

    stats_after = stats_before
    if partitions_to_rewrite := list(target_file_counts):
        table.rewrite(
            partitions_to_rewrite,
            _deduplicate_by_output_file(table, target_file_counts, rows_to_rewrite),
            max_file_rows,
        )
        # After deduplication any repeated key is a conflict, so the other columns need no shuffle.
        rewritten_stats = _compute_partition_stats(
            table, key, (), partitions_to_rewrite
        )
        stats_after = stats_before.where(
            ~F.col("partition").isin(partitions_to_rewrite)
        ).union(rewritten_stats)
    log.info("%s: %d partitions rewritten", table.spec.name, len(partitions_to_rewrite))
    return (
        stats_before.alias("before")
        .join(stats_after.alias("after"), "partition")
        .select(
            "partition",
            F.col("before.rows").alias("rows_before"),
            F.col("after.rows").alias("rows_after"),
            F.col("after.repeated_keys").alias("conflicts"),
            F.col("before.files").alias("files_before"),
            F.col("after.files").alias("files_after"),
        )
    )
