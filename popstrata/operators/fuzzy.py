"""Fuzzy matching of strings within edit distance 1, without a cross join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstrata.operators.lookup import lookup_join
from popstrata.workspace import measure

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER = 0xBF58476D1CE4E5B9
_HASH_MODULUS = 1 << 64


def join_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-column DataFrames on a Levenshtein distance of at most one code point.

    Returns both columns and ``distance`` (0 or 1). Both inputs should be deduplicated. Pass the
    smaller one as ``left``.
    """
    distance = F.levenshtein(*left.columns, *right.columns, threshold=1)
    return (
        find_edit_candidates(left, right)
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )


def find_edit_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return candidate pairs of strings that differ in at most one position.

    A single edit leaves the surrounding prefix and suffix intact. Each right string is indexed by
    its variants with one character replaced by a wildcard. Each left string generates variants of
    its own length, one shorter and one longer, and an equi-join matches them. Common prefixes and
    suffixes do not skew the join keys, and the join carries only a hash and a row ID.
    """
    (probe_col,), (target_col,) = left.columns, right.columns
    # Materialize the rows so that their generated IDs are stable.
    probes = measure(
        left.dropna().withColumn("_probe", F.monotonically_increasing_id())
    )
    targets = measure(
        right.dropna().withColumn("_target", F.monotonically_increasing_id())
    )
    probe_keys = _explode_wildcard_hashes(probes.frame, probe_col, growths=(-1, 0, 1))
    target_keys = _explode_wildcard_hashes(targets.frame, target_col, growths=(0,))
    pairs = measure(
        lookup_join(target_keys, probe_keys, ["_form"], "inner")
        .select("_probe", "_target")
        .distinct()
    )
    matched_targets = lookup_join(targets.frame, pairs, ["_target"], "inner")
    return lookup_join(matched_targets, probes, ["_probe"], "inner").select(
        probe_col, target_col
    )


def _explode_wildcard_hashes(
    df: DataFrame, text_col: str, growths: tuple[int, ...]
) -> DataFrame:
    """Explode ``text_col`` into one ``_form`` hash per single-wildcard variant.

    ``growths`` lists the variants' lengths relative to the original string. The hash is polynomial
    in the characters, so all variants of a string are computed from one prefix sum.
    """

    def compute_wildcard_hashes(text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            code_points * np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64)),
            out=sums[1:],
        )
        # The empty string has no wildcard position but still needs one hash.
        hashes = [np.zeros(int(-len(code_points) in growths), np.uint64)]
        for delta in growths:
            positions = np.arange(len(code_points) + delta)
            suffix_hashes = (sums[-1] - sums[positions + 1 - delta]) * np.uint64(
                pow(_HASH_BASE, delta, _HASH_MODULUS)
            )
            position_hashes = (positions + (len(positions) << 32)).astype(
                np.uint64
            ) * np.uint64(_HASH_MULTIPLIER)
            hashes.append(sums[positions] + suffix_hashes + position_hashes)
        return np.concatenate(hashes).view(np.int64)

    @F.arrow_udf("array<long>")
    def wildcard_hashes_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_wildcard_hashes, column.to_pylist()), pa.list_(pa.int64())
        )

    return df.withColumn("_form", F.explode_outer(wildcard_hashes_udf(text_col))).drop(
        text_col
    )
