"""Skew-aware joins that choose whether to broadcast from a table's measured size.

Spark estimates a table's size from its compressed files, and can be off by a factor of 50.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.workspace import MeasuredCheckpoint, measure, shuffle_partitions

BROADCAST_BYTES_CONF = "spark.popstrata.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.popstrata.hotKeyRows"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_DEFAULT_HOT_KEY_ROWS = 200_000
# Caps the broadcast list of hot keys. Any key beyond the cap has under 0.01% of the rows and is
# joined without salting.
_MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key at the hot key threshold. Sampling only affects
# partitioning; the join still processes every row.
_SIGHTINGS = 200
# In-place joins estimate the table size from 1 in N keys, only to choose the join strategy.
_SIZE_ESTIMATE_PARTITIONS = 200


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def with_join_hint(table: DataFrame | MeasuredCheckpoint) -> DataFrame:
    """Add a broadcast hint if ``table`` is small, else a shuffle hint. Assumes no hot keys."""
    if isinstance(table, DataFrame):
        table = measure(table)
    return table.frame.hint(
        "broadcast" if fits_broadcast(table) else _choose_shuffle_hint(table)
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame | MeasuredCheckpoint,
    keys: Sequence[str],
    how: str = "left",
    *,
    in_place: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has one or a few rows per key. Null keys match.

    The table is materialized once and measured. A small table is broadcast to avoid shuffling
    ``df``. Otherwise both sides are shuffled and the hot keys of ``df`` are salted.
    ``how`` is 'left', 'inner', 'semi' or 'anti'.

    Use ``in_place`` for a table that grows with the data, is already partitioned by ``keys`` and
    has no null keys. It is not checkpointed, broadcast or reshuffled; ``df`` is shuffled to match
    its partitioning. The join keys then come first in the result.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if in_place and isinstance(table, DataFrame):
        return _join_on_table_partitions(df, table, keys, how)
    if isinstance(table, DataFrame):
        table = measure(table)
    if fits_broadcast(table):
        return null_safe_join(df, with_join_hint(table), keys, how)
    return salted_join(df, table, keys, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(table: MeasuredCheckpoint) -> bool:
    """Return whether the table's size is within the broadcast threshold."""
    return table.size_bytes <= get_broadcast_threshold(table.frame.sparkSession)


def salted_join(
    df: DataFrame, table: MeasuredCheckpoint, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like :func:`lookup_join`, but always shuffle.

    Each hot key is salted in proportion to its row count, and its lookup rows are replicated for
    every salt.
    """
    hot_keys = _find_hot_keys(df, keys)
    strategy = _choose_shuffle_hint(table)
    if not hot_keys.row_count:
        return null_safe_join(df, table.frame.hint(strategy), keys, how)

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return null_safe_join(
            input_df, F.broadcast(hot_keys.frame), keys, "left"
        ).fillna(1, "_salts")

    # Salt by partition ID rather than a random number, so a retried task gets the same salts.
    salt = F.pmod(F.spark_partition_id(), "_salts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_df = with_salt_count(df).withColumn("_salt", salt).drop("_salts")
    replicated_df = (
        with_salt_count(table.frame).withColumn("_salt", all_salts).drop("_salts")
    )
    return null_safe_join(
        salted_df, replicated_df.hint(strategy), [*keys, "_salt"], how
    ).drop("_salt")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))


def _join_on_table_partitions(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using the existing partitioning of ``table``, with a separate lookup join for hot keys.

    Key filters are pushed down to the table scan, so reading a subset shuffles only that subset.
    """
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(table.schema[key].dataType) for key in keys]
    )
    sample = measure(table.filter(key_hash % _SIZE_ESTIMATE_PARTITIONS == 0))
    strategy = _choose_shuffle_hint(
        replace(sample, size_bytes=sample.size_bytes * _SIZE_ESTIMATE_PARTITIONS)
    )
    hot_hashes = [
        hash_value
        for (hash_value,) in _find_hot_keys(df, keys).frame.select(key_hash).collect()
    ]
    is_hot = key_hash.isin(hot_hashes)
    # A null-safe join would hash the keys differently and reshuffle the table.
    joined_df = df.filter(~is_hot).join(table.hint(strategy), list(keys), how)
    if not hot_hashes:
        return joined_df
    return joined_df.unionByName(
        lookup_join(df.filter(is_hot), table.filter(is_hot), keys, how)
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> MeasuredCheckpoint:
    """Detect hot keys by sampling, and return each with its salt count in ``_salts``."""
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SIGHTINGS / threshold)
    return measure(
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / (fraction * threshold)).cast("int").alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )


def _choose_shuffle_hint(table: MeasuredCheckpoint) -> str:
    """Choose a shuffle hash join (no sort) if each partition fits in memory, else sort-merge."""
    spark = table.frame.sparkSession
    fits_in_memory = table.size_bytes <= get_broadcast_threshold(
        spark
    ) * shuffle_partitions(spark)
    return "shuffle_hash" if fits_in_memory else "merge"
