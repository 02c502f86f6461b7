"""Skew-resistant row numbers, running totals and as-of values.

A plain window sends all rows of a group to one task, which fails when one product or customer
accounts for a large share of the data. These operators range-partition on both the group and sort
keys, splitting a large group into normal-sized slices. Each slice is scanned independently, then
adjusted by the aggregate of the group's preceding slices. At most one group continues into any
slice, so these carryovers are at most one row per partition and are broadcast.

In every function, `order` must break ties within a group wherever row order matters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_SLICE = "_slice"
_POSITION = "_place"
_GLOBAL_GROUP = "_everything"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the ordered rows of a group. Null inputs are skipped.

    Attributes:
        value: the input expression, evaluated for each row.
        fold: the window aggregate that accumulates the inputs.
        whole: the grouped aggregate that computes a slice's final value.
        merge: combines the carryover from preceding slices with the value within a slice.
        own_row: whether the window frame includes the current row.
    """

    value: Column
    fold: Callable[[Column], Column]
    whole: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    own_row: bool = True


def total(value: Column) -> RunningAggregate:
    """Build a running sum of `value`, including the current row."""
    return RunningAggregate(value, F.sum, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum of `value`, including the current row."""
    return RunningAggregate(value, F.max, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum of `value`, including the current row."""
    return RunningAggregate(value, F.min, F.min, F.least)


def previous_non_null(value: Column) -> RunningAggregate:
    """Build an as-of lookup of the last non-null `value` before the current row."""
    return RunningAggregate(
        value,
        fold=lambda column: F.last(column, ignorenulls=True),
        whole=lambda column: F.max_by(
            column, F.when(column.isNotNull(), F.col(_POSITION))
        ),
        merge=lambda carryover, current: F.coalesce(current, carryover),
        own_row=False,
    )


def with_running_aggregates(
    df: DataFrame, by: Sequence[str], order: SortOrder, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each of `aggregates`, accumulated within each `by` group.

    Args:
        order: expressions without a sort direction; rows sort ascending, nulls first.
    """
    sliced, by = _assign_slices(df.repartitionByRange(*by, *order), by)
    slice_window = Window.partitionBy(*by, _SLICE).orderBy(*order)
    results = {}
    for name, agg in aggregates.items():
        frame = slice_window.rowsBetween(
            Window.unboundedPreceding, 0 if agg.own_row else -1
        )
        results[name] = agg.fold(agg.value).over(frame)

    if _has_multiple_slices(sliced):
        sliced = sliced.join(
            F.broadcast(_compute_carryovers(sliced, by, order, aggregates)),
            _SLICE,
            "left",
        )
        has_carryover = F.struct(*by) == F.col("_continued")
        for name, agg in aggregates.items():
            results[name] = agg.merge(
                F.when(has_carryover, F.col("_carry")[name]), results[name]
            )
    return sliced.withColumns(results).select(
        *dict.fromkeys([*df.columns, *aggregates])
    )


def numbered(
    df: DataFrame, output_column: str, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each `by` group.

    Args:
        order: any sort expressions accepted by `orderBy`.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    # These ids are consecutive within a partition and start at 0 in the first partition.
    sliced, group_columns = _assign_slices(
        sorted_df.withColumn(_POSITION, F.monotonically_increasing_id()), by
    )
    if not by and not _has_multiple_slices(sliced):
        return sliced.select(*df.columns, (F.col(_POSITION) + 1).alias(output_column))

    slice_stats = sliced.groupBy(_SLICE, *group_columns).agg(
        F.min(_POSITION).alias("_first"), F.count("*").alias("_rows")
    )
    preceding_count = F.coalesce(
        F.sum("_rows").over(_preceding_slices_window(group_columns)), F.lit(0)
    )
    join_key = F.struct(*group_columns, _SLICE)
    offsets = slice_stats.select(
        join_key.alias("_piece"),
        (preceding_count + 1 - F.col("_first")).alias("_shift"),
    )
    return sliced.join(offsets, join_key == F.col("_piece"), "left").select(
        *df.columns, (F.col(_POSITION) + F.col("_shift")).alias(output_column)
    )


def top_n_per_group(df: DataFrame, window: WindowSpec, n: int) -> DataFrame:
    """Return the first `n` rows of each window partition, with their `sort_position`.

    No slicing is needed: for up to 1000 rows, Spark also applies the limit before the shuffle.
    """
    ranked = df.withColumn("sort_position", F.row_number().over(window))
    return ranked.filter(F.col("sort_position") <= n)


def _assign_slices(
    partitioned: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Add a slice id to each row and materialize, since range boundaries come from sampling."""
    slice_columns = {
        _SLICE: F.spark_partition_id(),
        **({} if by else {_GLOBAL_GROUP: F.lit(True)}),
    }
    return materialize(partitioned.withColumns(slice_columns)), by or [_GLOBAL_GROUP]


def _has_multiple_slices(sliced: DataFrame) -> bool:
    """Check the file count: the first slice always writes a file, the others only if non-empty."""
    return len(sliced.inputFiles()) > 1


def _compute_carryovers(
    sliced: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """For each slice that a group continues into, return the group and its preceding aggregates."""
    group_key = F.struct(*by)
    slice_bounds = sliced.groupBy(_SLICE).agg(
        F.min(group_key).alias("_lowest"), F.max(group_key).alias("_highest")
    )
    slice_stats = (
        sliced.join(F.broadcast(slice_bounds), _SLICE)
        .filter((group_key == F.col("_lowest")) | (group_key == F.col("_highest")))
        .withColumn(_POSITION, F.struct(*order))
        .groupBy(_SLICE, *by)
        .agg(*[agg.whole(agg.value).alias(name) for name, agg in aggregates.items()])
    )
    preceding_window = _preceding_slices_window(by)
    carryovers = [
        agg.fold(F.col(n)).over(preceding_window).alias(n)
        for n, agg in aggregates.items()
    ]
    return slice_stats.select(
        _SLICE,
        group_key.alias("_continued"),
        F.struct(*carryovers).alias("_carry"),
        F.count("*").over(preceding_window).alias("_earlier"),
    ).filter("_earlier > 0")


def _preceding_slices_window(by: Sequence[str]) -> WindowSpec:
    """Build a window over a group's preceding slice summaries (at most one per partition)."""
    return (
        Window.partitionBy(*by)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
