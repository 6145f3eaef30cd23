"""Compute per-group statistics and join them back to each row.

A window over an entire group sends that group to one task, so a table covering twenty years would
use only twenty tasks. These operators aggregate first, shuffling one row per task and group, and
then join the result back. As with a window, a null key forms its own group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popstrata.functions.numbers import percent, fast_round
from popstrata.operators.lookup import lookup_join
from popstrata.workspace import checkpoint

# Each bucket adds an aggregate column. Beyond this many, sorting is cheaper.
_MAX_BUCKETS = 64


def with_group_stats(
    df: DataFrame, group_cols: Sequence[str], stats: Mapping[str, Column]
) -> DataFrame:
    """Add the named aggregates of each row's group.

    ``df`` is read more than once, so pass a stored table or a checkpoint.
    """
    aggregates = [aggregate.alias(name) for name, aggregate in stats.items()]
    return lookup_join(df, df.groupBy(*group_cols).agg(*aggregates), group_cols)


def with_share_of_total(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *,
    total: str,
    share: str,
    digits: int = 2,
) -> DataFrame:
    """Add the group's sum as ``total`` and the row's rounded percentage of it as ``share``."""
    with_total = with_group_stats(df, group_cols, {total: F.sum(value_col)})
    return with_total.withColumn(share, fast_round(percent(value_col, total), digits))


def with_gap_to_mean(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *,
    mean: str,
    gap: str,
    digits: int = 2,
) -> DataFrame:
    """Add the group's rounded ``mean`` and the row's deviation from it as ``gap``.

    The deviation uses the rounded mean so that the published values are consistent.
    """
    with_mean = with_group_stats(
        df, group_cols, {mean: F.round(F.avg(value_col), digits)}
    )
    return with_mean.withColumn(gap, fast_round(F.col(value_col) - F.col(mean), digits))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, k: int, *, rank: str
) -> DataFrame:
    """Return the top ``k`` rows per group by descending ``value_col``, including ties.

    NaN ranks first and null last. ``df`` is read twice; for a small ``k`` it is not sorted.
    """
    candidates = checkpoint(top_k_candidates(df, group_cols, value_col, k))
    return rank_candidates(candidates, group_cols, value_col, k, rank=rank)


def top_k_candidates(
    df: DataFrame, group_cols: Sequence[str], value_col: str, k: int
) -> DataFrame:
    """Prune rows that cannot be in the top ``k``, leaving about ``k ln k`` per group.

    Each group's rows are hashed into ``k`` buckets. The bucket maxima always come from ``k``
    distinct rows, so any value below the smallest maximum has at least ``k`` rows above it.
    """
    if k > _MAX_BUCKETS:
        return df
    bucketed = df.withColumn(
        "_pile", F.pmod(F.xxhash64(F.monotonically_increasing_id()), k)
    )
    # A retried task may assign buckets differently, so keep its maxima in one row to avoid mixing
    # attempts. An empty bucket's null sorts first, leaving the group without a lower bound.
    maxima = [
        F.max(F.when(F.col("_pile") == bucket, F.col(value_col))) for bucket in range(k)
    ]
    lower_bounds = bucketed.groupBy(*group_cols).agg(
        F.sort_array(F.array(*maxima))[0].alias("_floor")
    )
    joined = lookup_join(df, lower_bounds, group_cols)
    return joined.filter(
        F.isnull("_floor") | (F.col(value_col) >= F.col("_floor"))
    ).drop("_floor")


def rank_candidates(
    candidates: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    k: int,
    *,
    rank: str,
) -> DataFrame:
    """Compute :func:`top_k_per_group` from materialized candidates, possibly from partial groups.

    Ranks are computed on each group's top ``k`` values and joined back to the matching rows.
    Filtering on ``rank()`` would shuffle an unbounded number of tied rows to a single task.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
    top_values = (
        candidates.select(
            *group_cols, value_col, F.row_number().over(rank_window).alias(rank)
        )
        .filter(F.col(rank) <= k)
        .groupBy(*group_cols, value_col)
        .agg(F.min(rank).alias(rank))
    )
    return lookup_join(candidates, top_values, [*group_cols, value_col], "inner")


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows uniformly from each group, keeping all rows of smaller groups.

    Rows are selected by a hash of the seed, the group and ``id_col``, which must be unique within a
    group. The sample does not depend on row order or partitioning. ``df`` is read twice.
    """
    hashed = df.withColumn("_ticket", F.xxhash64(F.lit(seed), *group_cols, id_col))
    sample_rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("_ticket"), id_col)
    )
    ranked = top_k_candidates(hashed, group_cols, "_ticket", size).withColumn(
        "_draw", sample_rank
    )
    return ranked.filter(F.col("_draw") <= size).drop("_ticket", "_draw")
