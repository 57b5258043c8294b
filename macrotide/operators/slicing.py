"""Window calculations on groups that are too large for one task.

Rows are range-partitioned into slices of similar size. Each slice is processed independently, and
the small amount of state it needs from other slices is joined in. Use these through
:class:`macrotide.operators.ordering.OrderedGroups`, which routes only oversized groups here.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macrotide import settings
from macrotide.operators.joins import join_lookup, join_nulls_equal
from macrotide.scratch import materialize

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows in the partition before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SlicedGroups:
    """Range-partitioned implementations of the ``OrderedGroups`` methods of the same name."""

    keys: Sequence[str]
    order: Sequence[str | Column]

    def number(self, df: DataFrame, name: str) -> DataFrame:
        # Spark's ids are consecutive within a partition, so each slice only needs an offset.
        sorted_df = self._cut(df).sortWithinPartitions(*self.keys, *self.order)
        sliced_df = materialize(
            sorted_df.withColumn("_id", F.monotonically_increasing_id())
        )
        slice_stats_df = sliced_df.groupBy(*self._slice_key).agg(
            F.max("_id").alias("_last_id"), F.count("*").alias("_rows")
        )
        offset = F.sum("_rows").over(cumulative_frame(self._slices_in_order)) - F.col(
            "_last_id"
        )
        offsets_df = slice_stats_df.select(*self._slice_key, offset.alias("_offset"))
        return (
            join_lookup(
                sliced_df, offsets_df, self._slice_key, "inner", nulls_equal=True
            )
            .withColumn(name, F.col("_id") + F.col("_offset"))
            .drop("_slice", "_id", "_offset")
        )

    def running_sums(self, df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
        sliced_df, window = self._with_carry(df, F.sum, exprs)
        sums = {}
        for name, expr in exprs.items():
            local_sum = F.sum(expr).over(cumulative_frame(window))
            carry = F.col(f"_carry.{name}")
            sums[name] = F.coalesce(local_sum + carry, local_sum, carry)
        return sliced_df.withColumns(sums).drop("_slice", "_carry")

    def max_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        sliced_df, window = self._with_carry(df, F.max, {name: value})
        preceding_max = F.greatest(
            F.max(value).over(preceding_frame(window)), f"_carry.{name}"
        )
        return sliced_df.withColumn(name, preceding_max).drop("_slice", "_carry")

    def with_neighbours(
        self, df: DataFrame, func: WindowTransform, before: int, after: int
    ) -> DataFrame:
        # Copy rows near a block boundary into the adjacent block, then drop the copies afterwards.
        block_size = max(
            settings.get_max_group_rows(df.sparkSession) // 10, before, after, 1
        )

        def block_id(offset: int) -> Column:
            return F.floor((F.col("_place") + offset) / block_size)

        blocks_df = self.number(df, "_place").withColumn(
            "_block", F.explode(F.sequence(block_id(-after), block_id(before)))
        )
        result_df = func(
            blocks_df, Window.partitionBy(*self.keys, "_block").orderBy("_place")
        )
        return result_df.where(F.col("_block") == block_id(0)).drop("_place", "_block")

    @property
    def _slice_key(self) -> list[str]:
        return [*self.keys, "_slice"]

    @property
    def _slices_in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _cut(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``. Materialize the result, as range boundaries change on each evaluation."""
        num_slices = 4 * settings.get_shuffle_partitions(df.sparkSession)
        partitioned_df = df.repartitionByRange(num_slices, *self.keys, *self.order)
        return partitioned_df.withColumn("_slice", F.spark_partition_id())

    def _with_carry(
        self,
        df: DataFrame,
        agg_func: Callable[[Column], Column],
        exprs: dict[str, Column],
    ) -> tuple[DataFrame, WindowSpec]:
        """Add ``_carry``, a struct of ``exprs`` aggregated over the group's preceding slices."""
        sliced_df = materialize(self._cut(df))
        totals_df = sliced_df.groupBy(*self._slice_key).agg(
            *[agg_func(expr).alias(name) for name, expr in exprs.items()]
        )
        frame = preceding_frame(self._slices_in_order)
        carry = F.struct(
            *[agg_func(F.col(name)).over(frame).alias(name) for name in exprs]
        )
        has_prev_slice = F.row_number().over(self._slices_in_order) > 1
        carry_df = totals_df.select(
            *self._slice_key, F.when(has_prev_slice, carry).alias("_carry")
        )

        # Safe to broadcast: at most one group spans each slice boundary, so there are fewer
        # carry rows than slices.
        broadcast_carry_df = F.broadcast(carry_df.where(F.col("_carry").isNotNull()))
        joined_df = join_nulls_equal(
            sliced_df, broadcast_carry_df, self._slice_key, "left"
        )
        return joined_df, Window.partitionBy(*self._slice_key).orderBy(*self.order)
