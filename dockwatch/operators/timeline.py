"""Skew-tolerant window functions over each key's ordered rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockwatch.operators.skew import (
    get_max_group_rows,
    find_skewed_keys,
    get_shuffle_partition_count,
)
from dockwatch.scratch import materialize

_SLICE = "_slice"

# Keep slices well below the size limit so that hash partitioning distributes them evenly.
_SLICES_PER_PART = 8


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


class Timeline:
    """Window operations over each key's totally ordered rows, such as a station's readings by arrival.

    A plain window sends all rows of a key to one task. A timeline first counts the rows per key.
    If no key is skewed, its methods use plain windows that share one shuffle. Otherwise, skewed
    keys are split into range slices on the first order column, which must be an integer or a
    timestamp. Each slice is scanned independently and combined with one summary row per
    neighbouring slice, giving the same result. The row count also sets the partition count.

    Methods take the rows that were counted, or rows derived from them, and add one column per
    keyword argument. They may also add a helper column, so select the columns you need at the end.
    Key and order columns must not be null.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self._position = F.col(order[0]).cast("long")
        largest_group_rows, total_rows = (
            rows.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
        )
        self._tasks = get_shuffle_partition_count(rows.sparkSession, total_rows or 0)
        max_rows = get_max_group_rows(rows.sparkSession)
        skewed_keys = (
            find_skewed_keys(rows, keys, max_rows)
            if total_rows and largest_group_rows > max_rows
            else None
        )
        self._slice_widths = (
            None if skewed_keys is None else self._measure_widths(rows, skewed_keys)
        )

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Repartition by key unless a key is skewed, so that deduplication and the windows share one shuffle."""
        return (
            rows.repartition(self._tasks, *self.keys)
            if self._slice_widths is None
            else rows
        )

    def previous(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add each value from the previous row (lag); null on a key's first row."""
        return self._neighbour(rows, values, F.lag, F.max_by)

    def following(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add each value from the next row (lead); null on a key's last row."""
        return self._neighbour(rows, values, F.lead, F.min_by)

    def carried(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Forward-fill the latest non-null value up to and including each row."""
        return self._scan(
            rows,
            values,
            inside=lambda value, window: F.last(value, ignorenulls=True).over(
                _cumulative_frame(window, 0)
            ),
            summary=lambda value: F.max_by(
                value, F.when(value.isNotNull(), F.struct(*self.order))
            ),
            outside=lambda summary, window: F.last(summary, ignorenulls=True).over(
                _cumulative_frame(window, -1)
            ),
            combine=lambda inside, outside, _: F.coalesce(inside, outside),
        )

    def running_total(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the cumulative sum of non-null values, including the current row; null if there are none."""
        return self._scan(
            rows,
            values,
            inside=lambda value, window: F.sum(value).over(
                _cumulative_frame(window, 0)
            ),
            summary=F.sum,
            outside=lambda summary, window: F.sum(summary).over(
                _cumulative_frame(window, -1)
            ),
            combine=lambda inside, outside, _: F.coalesce(
                inside + outside, inside, outside
            ),
        )

    def running_count(self, rows: DataFrame, **conditions: Column) -> DataFrame:
        """Add the cumulative count of rows matching each condition, including the current row."""
        return self.running_total(
            rows,
            **{
                name: F.when(condition, 1).otherwise(0)
                for name, condition in conditions.items()
            },
        )

    def as_of(self, rows: DataFrame, min_lag: int, **values: Column) -> DataFrame:
        """Add the latest non-null value at least ``min_lag`` before each row, measured on a single integer order column."""
        (order_column,) = self.order
        if self._slice_widths is None:
            window = (
                Window.partitionBy(*self.keys)
                .orderBy(order_column)
                .rangeBetween(Window.unboundedPreceding, -min_lag)
            )
            return rows.withColumns(
                {
                    name: F.last(value, True).over(window)
                    for name, value in values.items()
                }
            )

        # Insert a probe row ``min_lag`` before each row, then forward-fill the values onto the probes.
        rows = materialize(rows.drop(_SLICE))
        value_rows = rows.withColumns(values).select(
            *self.keys, order_column, *values, F.lit(False).alias("_asks")
        )
        probes = rows.select(
            *self.keys,
            (F.col(order_column) - min_lag).alias(order_column),
            F.lit(True).alias("_asks"),
        )
        probe_timeline = copy(self)
        probe_timeline.order = [order_column, "_asks"]
        combined_rows = value_rows.unionByName(probes, allowMissingColumns=True)
        filled_probes = probe_timeline.carried(
            combined_rows, **{name: F.col(name) for name in values}
        ).filter("_asks")
        as_of_values = filled_probes.select(
            *self.keys, (F.col(order_column) + min_lag).alias(order_column), *values
        )
        return rows.join(as_of_values, [*self.keys, order_column])

    def changes(self, rows: DataFrame, *state_columns: str) -> DataFrame:
        """Add ``before``, a struct of the previous row's state, and a ``changed`` flag.

        A key's first row counts as a change. The comparison is null-safe.
        """
        with_previous = self.previous(rows, before=F.struct(*state_columns))
        return with_previous.withColumn(
            "changed", ~F.struct(*state_columns).eqNullSafe(F.col("before"))
        )

    def runs(self, rows: DataFrame, *state_columns: str) -> DataFrame:
        """Apply :meth:`changes` and add ``run``, which numbers each key's consecutive runs of equal state from 1."""
        return self.running_count(
            self.changes(rows, *state_columns), run=F.col("changed")
        )

    def _measure_widths(self, rows: DataFrame, skewed_keys: DataFrame) -> DataFrame:
        """Compute slice widths from each key's interquartile range, so outliers like 1970 timestamps can't inflate them."""
        positions = rows.join(skewed_keys, self.keys).select(
            *self.keys, "parts", self._position.alias("position")
        )
        quartiles = F.percentile_approx("position", [0.25, 0.75], 100)
        iqr = quartiles[1].cast("double") - quartiles[0]
        width = F.greatest(2 * iqr / (F.col("parts") * _SLICES_PER_PART), F.lit(1.0))
        return materialize(
            positions.distinct()
            .groupBy(*self.keys, "parts")
            .agg(width.alias("_width"))
            .drop("parts")
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Assign slice ids for skewed keys and repartition by key and slice, unless the rows are already sliced."""
        if _SLICE in rows.columns:
            return rows
        with_widths = rows.join(self._slice_widths, self.keys, "left")
        sliced_rows = with_widths.withColumn(
            _SLICE, F.floor(self._position / F.col("_width"))
        ).drop("_width")
        return sliced_rows.repartition(self._tasks, *self.keys, _SLICE)

    def _neighbour(
        self,
        rows: DataFrame,
        values: dict[str, Column],
        offset_fn: Callable[[Column], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> DataFrame:
        def apply_offset(value: Column, window: WindowSpec) -> Column:
            return offset_fn(value).over(window)

        def fill_slice_boundary(
            inside: Column, outside: Column, window: WindowSpec
        ) -> Column:
            return F.when(
                apply_offset(self._position, window).isNull(), outside
            ).otherwise(inside)

        return self._scan(
            rows,
            values,
            inside=apply_offset,
            summary=lambda value: boundary_agg(value, F.struct(*self.order)),
            outside=apply_offset,
            combine=fill_slice_boundary,
        )

    def _scan(
        self,
        rows: DataFrame,
        values: dict[str, Column],
        inside: Callable[[Column, WindowSpec], Column],
        summary: Callable[[Column], Column],
        outside: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column, WindowSpec], Column],
    ) -> DataFrame:
        """Apply ``inside`` within each slice and ``outside`` across the slice summaries, then ``combine`` the results."""
        key_window = Window.partitionBy(*self.keys)
        if self._slice_widths is None:
            window = key_window.orderBy(*self.order)
            return rows.withColumns(
                {name: inside(value, window) for name, value in values.items()}
            )

        sliced_rows = self._sliced(rows)
        slice_keys = [*self.keys, _SLICE]
        summary_names = {name: f"_outside_{name}" for name in values}
        cross_slice_values = materialize(
            sliced_rows.filter(F.col(_SLICE).isNotNull())
            .groupBy(slice_keys)
            .agg(
                *(
                    summary(value).alias(summary_names[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    column: outside(F.col(column), key_window.orderBy(_SLICE))
                    for column in summary_names.values()
                }
            )
        )
        window = Window.partitionBy(slice_keys).orderBy(*self.order)
        result_columns = {
            name: combine(inside(value, window), F.col(summary_names[name]), window)
            for name, value in values.items()
        }
        return (
            sliced_rows.join(cross_slice_values, slice_keys, "left")
            .withColumns(result_columns)
            .drop(*summary_names.values())
        )
