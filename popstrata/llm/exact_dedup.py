"""Skew-aware exact deduplication using only DataFrame functions.

A Misra-Gries sketch finds candidate heavy-hitter digests, and an exact count verifies them. Their
canonical ids are broadcast, so very large duplicate groups are resolved without a shuffle. Only the
remaining digests are shuffled, and none of them has enough rows to cause a straggler task.

Texts are compared after collapsing each run of ASCII whitespace to a single space. The canonical id
of a group is its smallest id, with nulls ordered last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popstrata.llm.rows import wrap_in_struct, text_or_empty
from popstrata.workspace import (
    MeasuredCheckpoint,
    checkpoint,
    measure,
    shuffle_partitions,
)

# Skips single spaces, which are by far the most common case and need no replacement.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_MIN_COUNTERS = 1024
# At 100 bytes per heavy hitter, this caps the broadcast at 26 MB.
_MAX_COUNTERS = 1 << 18
# The sketch is guaranteed to report any digest with more than 7 / counters of the rows. With this
# many counters per task, every other digest has less than half the rows of an average task.
_COUNTERS_PER_TASK = 16
# Per-task sketches are first merged in this many groups, so no single task reads them all.
_MERGE_GROUPS = 64


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalised ``text`` column."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " "), 256)
    ).alias("digest")


def find_duplicate_groups(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and binary ``digest`` for each row.

    Repeated rows are counted individually, and all are ``kept`` if they have the canonical id.
    ``counters`` sets the sketch size, which affects how a group is processed but never the result.
    """
    digests = measure(docs.select("doc_id", text_digest()))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    window = Window.partitionBy("digest")
    non_skewed = digests.frame.join(heavy_hitters, "digest", "anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(window),
            "group_size": F.count("*").over(window),
        }
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return (
        digests.frame.join(heavy_hitters, "digest")
        .unionByName(non_skewed)
        .select("doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "digest")
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row with the canonical id per group."""
    heavy_hitters = find_heavy_hitters(
        measure(docs.select("doc_id", text_digest())), counters
    )
    is_duplicate = F.col("group_size").isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
    return (
        wrap_in_struct(docs, "doc_id", text_digest())
        .join(F.broadcast(heavy_hitters), "digest", "left")
        .filter(~is_duplicate)
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def find_heavy_hitters(
    digests: MeasuredCheckpoint, counters: int | None = None
) -> DataFrame:
    """Return ``digest``, ``keep_id`` and exact ``group_size`` for up to ``counters`` heavy hitters.

    Spark's ``approx_top_k`` functions implement a mergeable Misra-Gries sketch (Anderson et al., "A
    high-performance algorithm for identifying frequent items in data streams", 2017).
    """
    if counters is None:
        target_counters = _COUNTERS_PER_TASK * shuffle_partitions(
            digests.frame.sparkSession
        )
        counters = min(max(target_counters, _MIN_COUNTERS), _MAX_COUNTERS)
    size = F.lit(counters)
    candidates = (
        digests.frame.groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .agg(
            F.call_function("approx_top_k_accumulate", F.hex("digest"), size).alias(
                "summary"
            )
        )
        # Group by an always-true key, since a global aggregate fails on a task with no sketch.
        .groupBy(F.col("group") >= 0)
        .agg(F.call_function("approx_top_k_combine", "summary", size).alias("summary"))
        .select(
            F.inline_outer(F.call_function("approx_top_k_estimate", "summary", size))
        )
        .select(F.unhex("item").alias("digest"))
    )
    return checkpoint(
        digests.frame.join(F.broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, digests.row_count // counters))
    )
