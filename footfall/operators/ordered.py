"""Skew-tolerant window functions over groups of any size.

A standard window sorts each group in one task, which fails when one session or user holds a third of
the log. :class:`OrderedGroups` uses a standard window for unskewed groups. Hot groups are
range-partitioned into consecutive slices; each slice is windowed independently, and one summary row per
slice carries state across slice boundaries. The result is identical to that of a standard window::

    ordered_groups(views, ["session_id"], EVENT_ORDER).add(next_uri=lead("uri")).rows()
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from footfall.operators.skew import find_hot_keys, lookup
from footfall.workspace import Snapshot, as_dataframe, snapshot

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice.

    ``within_slice`` applies the function over a standard window. ``summarise`` aggregates a slice, given its
    rows' sort key. ``carry`` computes a slice's carry-over value from a window over its group's summaries,
    and ``combine`` computes a row's result from the slice's window and that carry-over value.
    """

    within_slice: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[WindowSpec, Column], Column]


def _offset_function(
    value: Column | str, offset: int, boundary_agg: Callable[..., Column]
) -> WindowFunction:
    def shift(column: Column | str, window: WindowSpec) -> Column:
        return lag(column, offset).over(window)

    return WindowFunction(
        within_slice=lambda window: shift(value, window),
        summarise=lambda sort_key: boundary_agg(value, sort_key),
        carry=shift,
        combine=lambda window, carried: when(
            shift(lit(True), window), shift(value, window)
        ).otherwise(carried),
    )


def previous(value: Column | str) -> WindowFunction:
    """Return the previous row's value (lag), or null on a group's first row."""
    return _offset_function(value, 1, max_by)


def lead(value: Column | str) -> WindowFunction:
    """Return the next row's value, or null on a group's last row."""
    return _offset_function(value, -1, min_by)


def _running_aggregate(
    value: Column | str, aggregate: Callable[..., Column], merge: Callable[..., Column]
) -> WindowFunction:
    def accumulate(window: WindowSpec) -> Column:
        return aggregate(value).over(window.rowsBetween(_FIRST, 0))

    return WindowFunction(
        within_slice=accumulate,
        summarise=lambda _: aggregate(value),
        carry=lambda summary, summary_window: aggregate(summary).over(
            summary_window.rowsBetween(_FIRST, -1)
        ),
        combine=lambda window, carried: merge(accumulate(window), carried),
    )


def running_sum(value: Column | str) -> WindowFunction:
    """Return the cumulative sum from the group's first row to the current row."""
    return _running_aggregate(
        value,
        F.sum,
        lambda slice_sum, carried: coalesce(slice_sum + carried, slice_sum, carried),
    )


def running_min(value: Column | str) -> WindowFunction:
    """Return the minimum non-null value from the group's first row to the current row."""
    return _running_aggregate(value, F.min, least)


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1))


def _group_aggregate(
    value: Column | str,
    aggregate: Callable[..., Column],
    summarise: Callable[..., Column],
) -> WindowFunction:
    return WindowFunction(
        within_slice=lambda window: aggregate(value).over(
            window.rowsBetween(_FIRST, _LAST)
        ),
        summarise=summarise,
        carry=lambda summary, summary_window: aggregate(summary).over(
            summary_window.rowsBetween(_FIRST, _LAST)
        ),
        combine=lambda _, carried: carried,
    )


def group_sum(value: Column | str) -> WindowFunction:
    """Return the sum over the whole group."""
    return _group_aggregate(value, F.sum, lambda _: F.sum(value))


def group_first(value: Column | str) -> WindowFunction:
    """Return the value on the group's first row, even if it is null."""
    return _group_aggregate(value, first, lambda sort_key: min_by(value, sort_key))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Create instances with :func:`ordered_groups`."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    slice_count: int = 0

    def add(self, **functions: WindowFunction) -> "OrderedGroups":
        """Add one column per function. A function that depends on another's output needs a separate call."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        new_cols = {
            name: function.within_slice(window) for name, function in functions.items()
        }
        sliced = None if self.sliced is None else self._add_by_slice(functions)
        return replace(
            self, ordinary=self.ordinary.withColumns(new_cols), sliced=sliced
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows. Subsequent window functions see only those that match."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop("_slice"))
        )

    def _add_by_slice(self, functions: dict[str, WindowFunction]) -> DataFrame:
        # Range boundaries are non-deterministic; checkpoint so that both consumers see the same slices.
        sliced = snapshot(self.sliced)
        slice_key = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        summaries = sliced.frame.groupBy(*slice_key).agg(
            *(
                function.summarise(struct(*self.order)).alias(name)
                for name, function in functions.items()
            )
        )
        carried = struct(
            *(
                function.carry(col(name), summary_window).alias(name)
                for name, function in functions.items()
            )
        )
        new_cols = {
            name: function.combine(slice_window, col(f"_carried.{name}"))
            for name, function in functions.items()
        }
        with_carried = lookup(
            sliced, summaries.select(*slice_key, carried.alias("_carried")), slice_key
        )
        # Repartition explicitly, or Spark would coalesce slices that compress well, such as duplicates, into one task.
        return (
            with_carried.repartitionById(self.slice_count, "_slice")
            .withColumns(new_cols)
            .drop("_carried")
        )


def ordered_groups(
    data: DataFrame | Snapshot, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Prepare ``data`` for window functions. ``order_by`` sorts ascending and must be unique within a group.

    This runs one count job over the key columns. Rows with hot keys are checkpointed with all their
    columns, so select the needed ones first, and pass a snapshot if ``data`` is expensive to compute.
    """
    df = as_dataframe(data)
    hot_keys = find_hot_keys(data, keys)
    if not hot_keys:
        return OrderedGroups(keys, order_by, df)
    hot_rows = snapshot(df.where(hot_keys.contains_row())).frame
    slice_count = sum(hot_keys.pieces.values())
    sliced = hot_rows.repartitionByRange(slice_count, *keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    return OrderedGroups(
        keys, order_by, df.where(~hot_keys.contains_row()), sliced, slice_count
    )
