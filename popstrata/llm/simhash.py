"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

If two fingerprints are within a given Hamming distance, at least one of their segments is within a
smaller one (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing",
2012). Each segment therefore gets a hash table, every fingerprint probes a small Hamming ball in
each table, and the candidates are verified on all 64 bits.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Oversized buckets skip
pairwise comparison and are connected by a separate method that is also exact.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from popstrata.llm.rows import filter_and_deduplicate, text_hash, text_or_empty
from popstrata.operators.components import connected_components
from popstrata.operators.lookup import lookup_join, salted_join
from popstrata.workspace import checkpoint, measure, spill

_FINGERPRINT_BITS = 64
_SEED = 42


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``shingle_words`` words.

    A text with fewer words forms a single shingle. Words are split on ASCII whitespace, and only
    A to Z are lowercased.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the ``text`` column, or zero if it has no words.

    A bit is set if it is set in more than half of the shingle hashes.
    """

    def majority_vote(hashes: np.ndarray) -> int:
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, dtype=np.uint32)
        )
        return np.packbits(votes > len(hashes) // 2).view(np.int64)[0]

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        hashes = (shingle_hashes(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(map(majority_vote, hashes), np.int64))

    return simhash(text_or_empty().cast("binary")).alias("fingerprint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``kept`` per row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest id in the connected component, with nulls sorted last. ``kept`` flags the row with
    that id; ties are broken by the smallest text hash.
    """
    fingerprints = spill(docs.select("doc_id", text_hash(), fingerprint(shingle_words)))
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "text_hash"
    )
    distinct_fingerprints = spill(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    edges = find_hamming_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    components = connected_components(edges, "fingerprint", "other")
    duplicate_groups = checkpoint(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_keys = duplicate_groups.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    canonical_lookup = lookup_join(
        duplicate_groups, canonical_keys, ["component"]
    ).select("fingerprint", "leader")
    canonical_key = F.coalesce("leader", sort_key)
    return lookup_join(fingerprints, canonical_lookup, ["fingerprint"]).select(
        *fingerprints.columns,
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`."""
    return filter_and_deduplicate(
        docs, find_near_duplicate_groups(docs, shingle_words, max_distance)
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, segments: int = 2, bucket_size: int = 32
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) connecting nearby distinct ``fingerprints``.

    Every pair within ``max_distance`` gets a direct edge, unless it involves a bucket of more than
    ``bucket_size`` fingerprints. Such a pair may instead be connected through a third fingerprint
    that is within ``max_distance`` of both.
    """
    entries, probes = [], []
    for segment in range(min(segments, max_distance + 1)):
        bits = range(
            segment * _FINGERPRINT_BITS // segments,
            (segment + 1) * _FINGERPRINT_BITS // segments,
        )
        key = F.col("fingerprint").bitwiseAND(_bitmask(bits))
        keyed = fingerprints.select(
            "fingerprint", F.lit(segment).alias("segment"), key.alias("key")
        )
        # Pigeonhole principle: exceeding this radius in every segment would exceed max_distance.
        radius = (max_distance - segment) // segments
        probe_key = F.col("key").bitwiseXOR(F.col("flip"))
        entries.append(keyed)
        # Distance is symmetric, so only the fingerprint with the greater key needs to probe.
        probes.append(
            keyed.withColumn("flip", F.explode(_hamming_ball_masks(bits, radius)))
            .filter(probe_key <= F.col("key"))
            .select("fingerprint", "segment", probe_key.alias("key"))
        )

    bucket_window = Window.partitionBy("segment", "key").orderBy("fingerprint")
    buckets = measure(
        reduce(DataFrame.union, entries)
        .withColumn("place", F.row_number().over(bucket_window))
        .filter(F.col("place") <= bucket_size + 1)
        .groupBy("segment", "key")
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    def is_within_distance(other: Column) -> Column:
        return F.bit_count(other.bitwiseXOR(F.col("fingerprint"))).between(
            1, max_distance
        )

    matches = measure(
        salted_join(
            reduce(DataFrame.union, probes), buckets, ["segment", "key"], "inner"
        )
        .select(
            "fingerprint",
            F.filter("members", is_within_distance).alias("close"),
            (F.size("members") > bucket_size).alias("is_crowded"),
        )
        .filter(F.col("is_crowded") | (F.size("close") > 0)),
        flag=F.col("is_crowded"),
    )
    edges = matches.frame.filter("not is_crowded").select(
        "fingerprint", F.explode("close").alias("other")
    )
    if matches.flagged_count:
        overflow_fingerprints = (
            matches.frame.filter("is_crowded").select("fingerprint").distinct()
        )
        edges = edges.union(
            _find_edges_by_midpoints(overflow_fingerprints, max_distance)
        )
    return edges.distinct()


def _find_edges_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect nearby fingerprints through shared Hamming midpoints, without pairwise comparison.

    Each fingerprint is exploded into all bit patterns within ``ceil(max_distance / 2)``. For each
    pattern, it is connected to the smallest fingerprint within ``floor(max_distance / 2)`` of that
    pattern. The cost per fingerprint is constant.
    """
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    candidate = F.when(F.bit_count("flip") <= max_distance // 2, F.col("fingerprint"))
    return (
        fingerprints.withColumn(
            "flip",
            F.explode(
                _hamming_ball_masks(range(_FINGERPRINT_BITS), (max_distance + 1) // 2)
            ),
        )
        .select("fingerprint", F.min(candidate).over(midpoint_window).alias("other"))
        .filter(F.col("fingerprint") != F.col("other"))
    )


def _hamming_ball_masks(bits: range, radius: int) -> Column:
    """Return an array literal of all XOR masks that flip at most ``radius`` of the ``bits``."""
    masks = [
        _bitmask(subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    ]
    return F.lit(np.array(masks, np.int64))


def _bitmask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )
