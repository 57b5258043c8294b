"""Skew-tolerant row numbers, running totals and moving windows.

A Spark window sends each group to one task, which is the cheapest plan unless the data is skewed.
:class:`OrderedGroups` uses that plan for normal-sized groups and splits only the oversized ones
across tasks. Both plans give the same result, provided that the sort order has no ties in a group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macrotide.operators.joins import join_totals
from macrotide.operators.sizing import MAX_HOT_KEYS, find_hot_keys, key_hash
from macrotide.operators.slicing import (
    WindowTransform,
    SlicedGroups,
    preceding_frame,
    cumulative_frame,
)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame grouped by ``keys`` and sorted by ``order`` within each group.

    Start with :meth:`measured` or :meth:`bounded`, chain calculations, and end with :meth:`rows` or
    :meth:`aggregate`. Normal-sized groups are shuffled once for the whole chain.
    """

    keys: Sequence[str]
    order: Sequence[str | Column]
    ordinary: DataFrame | None = None
    large: DataFrame | None = None

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
    ) -> Self:
        """Build from groups known to be small, such as series with at most one row per day."""
        return cls(keys, order, ordinary=df)

    @classmethod
    def measured(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str | Column],
        sized_on: DataFrame | None = None,
    ) -> Self:
        """Build from groups of unknown size, running a small Spark job to detect hot keys.

        If ``df`` is expensive, pass a cheaper DataFrame with the same hot keys as ``sized_on``.
        """
        hot_keys = find_hot_keys(df if sized_on is None else sized_on, keys)
        if not hot_keys:
            return cls(keys, order, ordinary=df)
        if not keys or len(hot_keys) == MAX_HOT_KEYS:
            return cls(keys, order, large=df)
        is_hot = key_hash(keys).isin(hot_keys)
        return cls(keys, order, ordinary=df.where(~is_hot), large=df.where(is_hot))

    def transform(self, func: Transform, if_large: Transform | None = None) -> Self:
        """Apply a per-group transform, using ``if_large`` for oversized groups when given."""
        return replace(
            self,
            ordinary=None if self.ordinary is None else func(self.ordinary),
            large=None if self.large is None else (if_large or func)(self.large),
        )

    def where(self, condition: Column) -> Self:
        """Filter rows by a condition."""
        return self.transform(lambda df: df.where(condition))

    def number(self, name: str) -> Self:
        """Add the 1-based row number within each group as a 64-bit integer."""
        row_number = F.row_number().over(self._window).cast("long")
        return self._add({name: row_number}, lambda df: self._slices.number(df, name))

    def running_sums(self, **exprs: Column) -> Self:
        """Add the cumulative sum of each expression within its group, ignoring nulls."""
        sums = {
            name: F.sum(expr).over(cumulative_frame(self._window))
            for name, expr in exprs.items()
        }
        return self._add(sums, lambda df: self._slices.running_sums(df, exprs))

    def max_before(self, name: str, value: Column) -> Self:
        """Add the maximum ``value`` over the group's preceding rows; null for the first row."""
        preceding_max = F.max(value).over(preceding_frame(self._window))
        return self._add(
            {name: preceding_max}, lambda df: self._slices.max_before(df, name, value)
        )

    def with_totals(self, **aggregates: Column) -> Self:
        """Add group-level aggregates to each row."""
        full_frame = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            name: aggregate.over(full_frame) for name, aggregate in aggregates.items()
        }
        return self._add(totals, lambda df: join_totals(df, self.keys, **aggregates))

    def with_neighbours(
        self, func: WindowTransform, before: int = 0, after: int = 0
    ) -> Self:
        """Apply ``func(df, window)`` to add columns that depend on neighbouring rows.

        ``func`` may read at most ``before`` preceding and ``after`` following rows, and must
        preserve any columns that it does not recognize.
        """
        return self.transform(
            lambda df: func(df, self._window),
            lambda df: self._slices.with_neighbours(df, func, before, after),
        )

    def number_runs(self, value: Column, peek: Sequence[str] = ()) -> Self:
        """Add ``run_no``, numbering each group's runs of consecutive rows with equal ``value``.

        Rows with a null value end a run and are dropped. For each column in ``peek``, its lead
        value is added as ``next_<column>``, computed before those rows are dropped.
        """

        def flag_run_starts(df: DataFrame, window: WindowSpec) -> DataFrame:
            lead_columns = {f"next_{name}": F.lead(name).over(window) for name in peek}
            is_run_start = ~value.eqNullSafe(F.lag(value).over(window))
            return df.withColumns({"_starts": is_run_start.cast("int"), **lead_columns})

        return (
            self.with_neighbours(flag_run_starts, before=1, after=1)
            .where(value.isNotNull())
            .running_sums(run_no=F.col("_starts"))
            .transform(lambda df: df.drop("_starts"))
        )

    def rows(self) -> DataFrame:
        """Return the rows of all groups as one DataFrame."""
        dfs = [df for df in (self.ordinary, self.large) if df is not None]
        return reduce(DataFrame.unionByName, dfs)

    def aggregate(
        self, *aggregates: Column, per: Sequence[str | Column] = ()
    ) -> DataFrame:
        """Aggregate to one row per group, or per value of ``per`` within each group."""
        return self.transform(
            lambda df: df.groupBy(*self.keys, *per).agg(*aggregates)
        ).rows()

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def _slices(self) -> SlicedGroups:
        return SlicedGroups(self.keys, self.order)

    def _add(self, columns: dict[str, Column], if_large: Transform) -> Self:
        return self.transform(lambda df: df.withColumns(columns), if_large)
