"""Skew-aware ranks, running sums and state periods.

An ordered window sorts each group in a single task, which is a bottleneck for hot groups. Sampling
detects those groups and the range bounds that split them into slices of roughly equal size. Rows
are shuffled once, by group and slice, and the window runs on each slice. Cross-slice adjustments
are computed in a summary table with one row per slice of a hot group, which is broadcast back.

Sampling only affects partitioning. The sample comes from ``rows``, which is then read twice, or
from ``like``, a cheaper DataFrame with a similar distribution.

A sort order maps column names to directions: ``{"Populacao": F.desc, "Cod_UF": F.asc}``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popstrata.operators.lookup import get_hot_key_threshold, null_safe_join
from popstrata.workspace import (
    MeasuredCheckpoint,
    checkpoint,
    measure,
    shuffle_partitions,
)

SortOrder = Mapping[str, Callable[[str], Column]]

_SLICE_COL = "_slice"
_GROUP_HASH_COL = "_group_hash"
_DESCENDING = (F.desc, F.desc_nulls_first, F.desc_nulls_last)
_NULLS_FIRST = (F.asc, F.asc_nulls_first, F.desc_nulls_first)
# Number of sampled rows per slice.
_SIGHTINGS = 100
# Maximum slices per task, which limits the size of both broadcasts.
_SLICES_PER_TASK = 4
# monotonically_increasing_id stores the row offset within a partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def sort_keys(order: SortOrder) -> list[Column]:
    """Convert ``order`` to sort expressions for ``orderBy``."""
    return [direction(name) for name, direction in order.items()]


def _with_partition_id(rows: DataFrame) -> DataFrame:
    """Add each row's partition ID.

    After a range shuffle this is the slice ID. Before a shuffle it is a tiebreaker that spreads
    large runs of equal rows across tasks and is stable across task retries.
    """
    return rows.withColumn(_SLICE_COL, F.spark_partition_id())


def _is_after_bound(order: SortOrder, bound: Column) -> Column:
    """Return whether a row sorts after ``bound``, a struct of the sort columns."""
    is_after = F.lit(False)
    for name, direction in reversed(list(order.items())):
        value, bound_value = F.col(name), bound[name]
        col_is_after = (
            value < bound_value if direction in _DESCENDING else value > bound_value
        )
        col_is_after = F.coalesce(
            col_is_after, (bound_value if direction in _NULLS_FIRST else value).isNull()
        )
        is_after = F.when(value.eqNullSafe(bound_value), is_after).otherwise(
            col_is_after
        )
    return is_after


def _compute_slice_bounds(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, threshold: int
) -> MeasuredCheckpoint:
    """Compute the sorted slice ``_bounds`` of each hot group. ``listed`` holds the bound counts."""
    spark = rows.sparkSession
    keys_df = _with_partition_id(rows).select(*group_cols, *order)
    sample = measure(keys_df.sample(min(1.0, _SIGHTINGS / threshold), seed=0))
    if sample.row_count <= _SIGHTINGS:
        return sample
    max_sample_rows = _SIGHTINGS * _SLICES_PER_TASK * shuffle_partitions(spark)
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*sort_keys(order))
    )
    return measure(
        sample.frame.sample(min(1.0, max_sample_rows / sample.row_count), seed=1)
        .withColumn("_place", row_number)
        .filter(F.col("_place") % _SIGHTINGS == 0)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(F.struct("_place", *order))).alias("_bounds")),
        listing=F.size("_bounds"),
    )


class _SlicedWindows:
    """Window specs and helpers for processing groups in slices, or contiguous sorted ranges."""

    def __init__(
        self,
        source_df: DataFrame,
        group_cols: Sequence[str],
        order: SortOrder,
        row_count: int | None = None,
    ) -> None:
        threshold = get_hot_key_threshold(source_df.sparkSession)
        if row_count is not None:
            threshold = min(
                threshold, 1 + row_count // shuffle_partitions(source_df.sparkSession)
            )
        self._group = list(group_cols)
        self._cutting_order = {**order, _SLICE_COL: F.asc}
        self._bounds = _compute_slice_bounds(
            source_df, group_cols, self._cutting_order, threshold
        )
        self.are_whole_groups = not self._bounds.listed
        # Lead with the group hash: Spark sorts fastest when the first key distinguishes rows.
        slice_window = Window.partitionBy(
            _GROUP_HASH_COL, *group_cols, _SLICE_COL, "_task"
        )
        self.in_piece = slice_window.orderBy(*sort_keys(order))
        # Sharing the sort order lets Spark compute both windows in one pass.
        self.whole_piece = self.in_piece.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        self.all_pieces = Window.partitionBy(*group_cols)
        self.across_pieces = self.all_pieces.orderBy(_SLICE_COL)
        self.earlier_pieces = self.across_pieces.rowsBetween(
            Window.unboundedPreceding, -1
        )

    def cut(self, rows: DataFrame) -> DataFrame:
        """Repartition by group and slice, assigning a group's slices to consecutive partitions."""
        num_partitions = shuffle_partitions(rows.sparkSession)
        sliced_df = (
            rows.withColumn(_SLICE_COL, F.lit(0))
            if self.are_whole_groups
            else self._sliced(rows)
        )
        partition_id = (
            F.pmod(_GROUP_HASH_COL, F.lit(num_partitions)) + F.col(_SLICE_COL)
        ) % num_partitions
        return (
            sliced_df.withColumn(_GROUP_HASH_COL, F.xxhash64(*self._group))
            .withColumn("_task", partition_id.cast("int"))
            .repartitionById(num_partitions, "_task")
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID, the count of its group's bounds before it, by binary search."""
        bounds_df = F.broadcast(self._bounds.frame)
        bound_index = F.col("_passed")
        rows = null_safe_join(_with_partition_id(rows), bounds_df, self._group, "left")
        rows = rows.withColumn("_passed", F.lit(0))
        for bit in reversed(range(max(self._bounds.listed).bit_length())):
            bound = F.get("_bounds", bound_index + (2**bit - 1))
            is_after = bound.isNotNull() & _is_after_bound(self._cutting_order, bound)
            rows = rows.withColumn(
                "_passed", F.when(is_after, bound_index + 2**bit).otherwise(bound_index)
            )
        sliced_df = rows.withColumns(
            {_SLICE_COL: bound_index, "_is_cut": F.isnotnull("_bounds")}
        )
        return sliced_df.drop("_bounds", "_passed")

    def store(self, sliced_df: DataFrame) -> DataFrame:
        """Flag the last row in each slice of a hot group, and checkpoint the result for reuse."""
        is_last = F.lead(_SLICE_COL).over(self.in_piece).isNull() & F.col("_is_cut")
        return checkpoint(
            sliced_df.withColumn("_is_last", is_last).drop(_GROUP_HASH_COL, "_task")
        )

    def edges(
        self, checkpoint_df: DataFrame, columns: Sequence[Column | str]
    ) -> DataFrame:
        """Select ``columns`` from the last row in each slice of a hot group."""
        return checkpoint_df.filter("_is_last").select(
            _SLICE_COL, *self._group, *columns
        )

    def carry(
        self,
        checkpoint_df: DataFrame,
        summary_df: DataFrame,
        adjustments: Mapping[str, Column],
    ) -> DataFrame:
        """Broadcast join the per-slice ``adjustments`` to each row. Unsplit groups get nulls."""
        columns = [column.alias(name) for name, column in adjustments.items()]
        join_keys = [_SLICE_COL, *self._group]
        return null_safe_join(
            checkpoint_df,
            F.broadcast(summary_df.select(*join_keys, *columns)),
            join_keys,
            "left",
        )

    def piece_totals(self, amounts: Mapping[str, Column]) -> dict[str, Column]:
        """Build expressions that sum ``amounts`` per slice, for :meth:`store`."""
        return {
            name: F.sum(amount).over(self.whole_piece)
            for name, amount in amounts.items()
        }

    def carried_totals(self, names: Iterable[str]) -> dict[str, Column]:
        """Build expressions that sum the slice totals per group, for :meth:`carry`."""
        return {f"_all_{name}": F.sum(name).over(self.all_pieces) for name in names}

    def group_totals(self, names: Iterable[str]) -> list[Column]:
        """Return the group totals, falling back to the slice totals for unsplit groups."""
        return [F.coalesce(f"_all_{name}", name).alias(name) for name in names]


def with_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    *,
    rank: str,
    totals: Mapping[str, Column] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a ``rank`` column: one plus the number of rows in the group that sort strictly earlier.

    ``totals`` maps output column names to expressions summed per group, with no extra shuffle.
    """
    totals = totals or {}
    windows = _SlicedWindows(rows if like is None else like, group_cols, order)
    ranked_df = windows.cut(rows).withColumns(
        {
            "_rank": F.rank().over(windows.in_piece).cast("long"),
            "_size": F.count("*").over(windows.whole_piece),
            **windows.piece_totals(totals),
        }
    )
    if windows.are_whole_groups:
        return ranked_df.select(*rows.columns, F.col("_rank").alias(rank), *totals)

    checkpoint_df = windows.store(ranked_df)
    sort_key = F.struct(*order)
    rows_before = F.coalesce(F.sum("_size").over(windows.earlier_pieces), F.lit(0))
    # Ties can span several slices, and all take the rank assigned in the first of those slices.
    starts_run = ~F.col("_last").eqNullSafe(F.lag("_last").over(windows.across_pieces))
    summary_df = (
        windows.edges(
            checkpoint_df, ["_rank", "_size", sort_key.alias("_last"), *totals]
        )
        .withColumns({"_before": rows_before, "_opens_run": starts_run})
        .withColumn(
            "_run_rank", F.when(F.col("_opens_run"), F.col("_before") + F.col("_rank"))
        )
    )
    adjustments = {
        "_before": F.col("_before"),
        "_open_value": F.lag("_last").over(windows.across_pieces),
        "_open_rank": F.max("_run_rank").over(windows.earlier_pieces),
        **windows.carried_totals(totals),
    }
    group_rank = F.when(
        sort_key == F.col("_open_value"), F.col("_open_rank")
    ).otherwise(F.coalesce("_before", F.lit(0)) + F.col("_rank"))
    return windows.carry(checkpoint_df, summary_df, adjustments).select(
        *rows.columns, group_rank.alias(rank), *windows.group_totals(totals)
    )


def with_running_sums(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    sum_cols: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Add running sums and group totals for ``sum_cols``, which must be non-null.

    ``<name>_before`` is the sum over the group's preceding rows, and ``<name>_total`` is the sum
    over the whole group. The order of tied rows is undefined.

    If ``row_count`` is given, a group is split once it exceeds one task's share of the rows.
    """
    windows = _SlicedWindows(rows, group_cols, order, row_count)
    preceding_window = windows.in_piece.rowsBetween(Window.unboundedPreceding, -1)
    totals = {f"{name}_total": F.col(name) for name in sum_cols}
    local_sums = {
        f"_near_{name}": F.sum(name).over(preceding_window) for name in sum_cols
    }
    summed_df = windows.cut(rows).withColumns(
        {**local_sums, **windows.piece_totals(totals)}
    )
    if windows.are_whole_groups:
        running_sums = [
            F.zeroifnull(f"_near_{name}").alias(f"{name}_before") for name in sum_cols
        ]
        return summed_df.select(*rows.columns, *running_sums, *totals)

    checkpoint_df = windows.store(summed_df)
    adjustments = windows.carried_totals(totals)
    running_sums = []
    for name in sum_cols:
        adjustments[f"_far_{name}"] = F.sum(f"{name}_total").over(
            windows.earlier_pieces
        )
        running_sum = F.zeroifnull(f"_far_{name}") + F.zeroifnull(f"_near_{name}")
        running_sums.append(running_sum.alias(f"{name}_before"))
    return windows.carry(
        checkpoint_df, windows.edges(checkpoint_df, list(totals)), adjustments
    ).select(*rows.columns, *running_sums, *windows.group_totals(totals))


def build_state_periods(
    events_df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    *,
    state: str,
    start: str,
    end: str,
) -> DataFrame:
    """Keep each group's first event and every event that changes ``state``, which may be null.

    Adds an ``end`` column with the ``start`` of the next period, or null for the last period.
    """
    windows = _SlicedWindows(events_df, group_cols, order)
    is_first = F.row_number().over(windows.in_piece) == 1
    is_unchanged = F.col(state).eqNullSafe(F.lag(state).over(windows.in_piece))
    changes_df = (
        windows.cut(events_df)
        .withColumns({"_is_first": is_first, "_repeats": is_unchanged})
        .filter(F.col("_is_first") | ~F.col("_repeats"))
        .withColumns(
            {
                end: F.lead(start).over(windows.in_piece),
                "_first_start": F.first(start).over(windows.in_piece),
                "_second_start": F.nth_value(start, 2).over(windows.in_piece),
                "_first_state": F.first(state).over(windows.in_piece),
            }
        )
    )
    if windows.are_whole_groups:
        return changes_df.select(*events_df.columns, end)

    checkpoint_df = windows.store(changes_df)
    # A slice's first event is not a state change if the previous slice ended in the same state.
    continues_period = (F.row_number().over(windows.across_pieces) > 1) & F.col(
        "_first_state"
    ).eqNullSafe(F.lag(state).over(windows.across_pieces))
    summary_df = windows.edges(
        checkpoint_df, [state, "_first_state", "_first_start", "_second_start"]
    )
    first_start = F.col("_first_start")
    second_start = F.col("_second_start")
    first_change = F.when(F.col("_goes_on"), second_start).otherwise(first_start)
    following_slices = windows.all_pieces.orderBy(F.desc(_SLICE_COL)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    adjustments = {
        "_goes_on": F.col("_goes_on"),
        "_next_change": F.last(first_change, ignorenulls=True).over(following_slices),
    }
    return (
        windows.carry(
            checkpoint_df,
            summary_df.withColumn("_goes_on", continues_period),
            adjustments,
        )
        .filter(~(F.col("_is_first") & F.col("_goes_on").eqNullSafe(True)))
        .select(*events_df.columns, F.coalesce(end, "_next_change").alias(end))
    )


def sort_with_salting(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort like ``orderBy``, salting the sort key to spread large runs of ties across tasks."""
    keys = sort_keys(order)
    partitioned_df = _with_partition_id(rows).repartitionByRange(*keys, _SLICE_COL)
    return partitioned_df.drop(_SLICE_COL).sortWithinPartitions(*keys)


def with_global_row_number(
    rows: DataFrame, order: SortOrder, *, position: str
) -> DataFrame:
    """Add a 1-based global row number. The output is sorted across and within partitions."""
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    sorted_df = _with_partition_id(sort_with_salting(rows, order))
    checkpoint_df = checkpoint(sorted_df.withColumn("_place", row_offset))
    # Collects only one count per shuffle partition, regardless of the number of rows.
    partition_sizes = dict(checkpoint_df.groupBy(_SLICE_COL).count().collect())
    ordered_sizes = [
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    ]
    partition_starts = F.lit(list(accumulate(ordered_sizes, initial=1)))
    row_number = partition_starts[F.col(_SLICE_COL)] + F.col("_place")
    return checkpoint_df.select(row_number.alias(position), *rows.columns)
