"""Count byte n-grams and score texts against a table of n-gram weights.

Byte n-grams need no vocabulary, so they cover every script and spelling. An *encoder* converts a
text to the bytes to be modelled. Its output may contain ``BOUNDARY``, which terminates a segment
and left-pads the next, so n-grams never span segments. The end of a text is also a boundary.

Each n-gram is packed losslessly into an integer: a leading 1 bit followed by up to seven bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.llm.batches import (
    extend_schema,
    build_list_array,
    lengths_to_offsets,
    split_batches,
)
from popstrata.llm.rows import text_or_empty
from popstrata.operators.lookup import get_broadcast_threshold, salted_join
from popstrata.workspace import MeasuredCheckpoint, measure, spill

TextEncoder = Callable[[bytes], bytes]

# This byte never occurs in valid UTF-8.
BOUNDARY = b"\xff"
EMPTY_GRAM = 1
MAX_ORDER = 7

# Sum weights as fixed-point integers so that results do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
_BYTES_AT_ONCE = 1 << 21
# A prime number of bits, 8 MB in total.
_FILTER_BITS = 67_108_859
_DEFAULT_HOT_GRAMS = 1 << 17
# 16 bytes for an n-gram and its weight, plus 16 for its entry in the per-task hash index.
_BYTES_PER_HOT_GRAM = 32


def gram_context(gram: Column) -> Column:
    """Return ``gram`` without its last byte."""
    return F.shiftright(gram, 8)


def gram_length(gram: Column) -> Column:
    """Return the number of bytes in ``gram``."""
    return F.shiftright(F.length(F.hex(gram)), 1)


def gram_suffix(gram: Column, length: Column) -> Column:
    """Return the last ``length`` bytes of ``gram``."""
    marker = F.call_function("shiftleft", F.lit(1).cast("long"), length * 8)
    return gram % marker + marker


def count_ngrams(docs: DataFrame, encoder: TextEncoder, order: int) -> DataFrame:
    """Count the n-grams of ``order`` bytes across all texts, returning ``gram`` and ``count``."""
    _validate_order(order)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BYTES_AT_ONCE):
            stream, _ = _encode_texts(batch["text"], encoder)
            for _, grams in _iter_ngram_batches(stream, order):
                gram_counts = pa.array(grams).value_counts()
                yield pa.record_batch(gram_counts.flatten(), names=["gram", "count"])

    return (
        docs.select(text_or_empty().cast("binary").alias("text"))
        .mapInArrow(count_partition, "gram bigint, count bigint")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )


def broadcast_capacity(spark: SparkSession) -> int:
    """Return how many n-grams fit the broadcast threshold, but at least ``_DEFAULT_HOT_GRAMS``."""
    return max(
        _DEFAULT_HOT_GRAMS, get_broadcast_threshold(spark) // _BYTES_PER_HOT_GRAM
    )


def sum_weights(
    docs: DataFrame,
    weights: DataFrame,
    encoder: TextEncoder,
    order: int,
    keep: Sequence[str],
    hot_grams: int = _DEFAULT_HOT_GRAMS,
) -> DataFrame:
    """Return each row's ``keep`` columns, encoded ``length`` and ``total`` n-gram weight.

    ``weights`` has columns ``gram``, ``weight`` and ``uses``. Each position in a text contributes
    the weights of all n-grams of 0 to ``order`` bytes that end there.

    The weight table is partitioned by n-gram and joined to each text's n-gram counts. To avoid
    skew, up to ``hot_grams`` of the most used n-grams are broadcast and summed map-side. If that
    covers the whole table, the rows are neither materialised nor shuffled.
    """
    _validate_order(order)
    units = F.round(F.col("weight") * _FIXED_POINT_SCALE).cast("long").alias("units")
    weights = weights.select("gram", units, "uses").where(F.col("units") != 0)
    table = measure(weights, listing=gram_length(F.col("gram")))
    cache = _WeightCache.of(table, [n for n in table.listed if n <= order], hot_grams)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BYTES_AT_ONCE):
            stream, lengths = _encode_texts(batch["text"], encoder)
            hot_units, cold_counts = cache.tally(stream, lengths, order)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "length": lengths,
                    "hot_units": hot_units,
                    "others": cold_counts,
                }
            )

    texts = docs.select(
        F.struct(*keep).alias("row"), text_or_empty().cast("binary").alias("text")
    )
    schema = extend_schema(
        texts.select("row").schema,
        "length bigint, hot_units bigint, others array<struct<gram bigint, count bigint>>",
    )
    rows = texts.mapInArrow(score_partition, schema)
    if len(cache.grams) == table.row_count:
        return rows.select(
            "row.*", "length", (F.col("hot_units") / _FIXED_POINT_SCALE).alias("total")
        )

    # Materialise the rows so that their generated ids stay stable across task retries.
    rows = spill(rows.withColumn("n", F.monotonically_increasing_id()))
    cold_units = (
        salted_join(rows.select("n", F.inline("others")), table, ["gram"], "inner")
        .groupBy("n")
        .agg(F.sum(F.col("count") * F.col("units")).alias("other_units"))
    )
    total = (F.col("hot_units") + F.zeroifnull("other_units")) / _FIXED_POINT_SCALE
    return rows.join(cold_units, "n", "left").select(
        "row.*", "length", total.alias("total")
    )


@dataclass(frozen=True)
class _WeightCache:
    """Per-task cache of hot n-gram weights, with a Bloom filter of the remaining (cold) n-grams.

    The filter drops most n-grams that are missing from the table before the join, and never
    affects the result. ``markers`` holds the leading bit for each n-gram length that occurs in the
    table and needs a lookup.
    """

    grams: pd.Index
    units: np.ndarray
    bit_filter: np.ndarray
    markers: np.ndarray

    @staticmethod
    def of(
        table: MeasuredCheckpoint, lengths: Sequence[int], hot_grams: int
    ) -> _WeightCache:
        is_hot = _is_hot_gram(table, hot_grams)
        hot = table.frame.where(is_hot).select("gram", "units").toArrow()
        cold = table.frame.where(~is_hot)
        bit = (F.col("gram") % _FILTER_BITS).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
        words = cold.groupBy(F.shiftright(bit, 6)).agg(F.bit_or(mask)).toArrow()
        bit_filter = np.zeros(_FILTER_BITS // 64 + 1, np.int64)
        bit_filter[words[0].to_numpy()] = words[1].to_numpy()
        # Append a zero weight as the sentinel for cache misses, which have index -1.
        units = np.append(hot["units"], 0)
        markers = 256 ** np.array(sorted(lengths), np.int64)
        return _WeightCache(
            pd.Index(hot["gram"].to_numpy()), units, bit_filter, markers
        )

    def tally(
        self, stream: bytes, lengths: np.ndarray, order: int
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's fixed-point sum of hot weights and its candidate cold n-gram counts.

        N-grams never cross a boundary, so segments are deduplicated before the lookup.
        """
        ends = np.flatnonzero(np.frombuffer(stream, np.uint8) == BOUNDARY[0]) + 1
        codes, distinct, segment_lengths = _deduplicate_segments(stream, ends)
        units, cold_counts = self._tally_segments(distinct, segment_lengths, order)
        offsets = np.searchsorted(ends, lengths_to_offsets(lengths), side="right")

        sizes = cold_counts.value_lengths().to_numpy()
        text_ids, cold_codes, repeats = _segment_code_counts(offsets, codes, sizes > 0)
        grams, counts = cold_counts.take(cold_codes).flatten().flatten()
        text_ids = np.repeat(text_ids, sizes[cold_codes])
        repeats = np.repeat(repeats, sizes[cold_codes])
        counts_by_text = _group_counts_by_owner(
            len(lengths), text_ids, grams, counts.to_numpy() * repeats
        )
        return _segment_sums(offsets, units[codes]), counts_by_text

    def _tally_segments(
        self, stream: bytes, lengths: np.ndarray, order: int
    ) -> tuple[np.ndarray, pa.ListArray]:
        offsets = lengths_to_offsets(lengths)
        hot_units = np.zeros(len(lengths), np.int64)
        cold_batches = []
        for start, grams in _iter_ngram_batches(stream, order):
            codes, distinct = pd.factorize(grams, size_hint=len(grams) // 8)
            suffixes = distinct[:, None] & (self.markers - 1) | self.markers
            hot_indices = self.grams.get_indexer(suffixes.ravel()).reshape(
                suffixes.shape
            )
            batch_offsets = np.clip(offsets - start, 0, len(grams))
            hot_units += _segment_sums(
                batch_offsets, self.units[hot_indices].sum(1)[codes]
            )

            is_cold = hot_indices < 0
            bits = suffixes[is_cold] % _FILTER_BITS
            is_cold[hot_indices < 0] = (self.bit_filter[bits >> 6] >> (bits & 63)) & 1
            segment_ids, cold_codes, counts = _segment_code_counts(
                batch_offsets, codes, is_cold.any(1)
            )
            rows, cols = np.nonzero(is_cold[cold_codes])
            cold_batches.append(
                (segment_ids[rows], suffixes[cold_codes[rows], cols], counts[rows])
            )
        segment_ids, grams, counts = map(
            np.concatenate, zip(*cold_batches, strict=True)
        )
        return hot_units, _group_counts_by_owner(
            len(lengths), segment_ids, grams, counts
        )


def _is_hot_gram(table: MeasuredCheckpoint, limit: int) -> Column:
    """Build a predicate matching up to ``limit`` n-grams with strictly more uses than the rest.

    The cutoff comes from a histogram, because a sort with a limit would end in a single task.
    """
    if table.row_count <= limit:
        return F.lit(True)
    histogram = (
        table.frame.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    cutoff_idx = np.searchsorted(
        np.cumsum(histogram["count"].to_numpy()), limit, side="right"
    )
    return F.col("uses") > histogram["uses"][cutoff_idx].as_py()


def _deduplicate_segments(
    stream: bytes, ends: np.ndarray
) -> tuple[np.ndarray, bytes, np.ndarray]:
    """Return each segment's dictionary code, the distinct segments as bytes, and their lengths."""
    buffers = [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(stream)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(ends), buffers
    ).dictionary_encode()
    lengths = pc.binary_length(encoded.dictionary).to_numpy()
    distinct = encoded.dictionary.buffers()[2].slice(0, lengths.sum()).to_pybytes()
    return encoded.indices.to_numpy(), distinct, lengths


def _segment_sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _segment_code_counts(
    offsets: np.ndarray, codes: np.ndarray, code_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the codes selected by ``code_mask`` in each segment delimited by ``offsets``.

    Returns parallel arrays of segment indices, codes and counts.
    """
    positions = np.flatnonzero(code_mask[codes])
    segment_ids = np.searchsorted(offsets, positions, side="right") - 1
    pairs, counts = np.unique(
        segment_ids * len(code_mask) + codes[positions], return_counts=True
    )
    return *np.divmod(pairs, len(code_mask)), counts


def _group_counts_by_owner(
    size: int, owner_ids: np.ndarray, grams: np.ndarray | pa.Array, counts: np.ndarray
) -> pa.ListArray:
    """Group (``gram``, ``count``) entries into ``size`` lists. ``owner_ids`` must be sorted."""
    gram_counts = pa.StructArray.from_arrays([grams, counts], ["gram", "count"])
    return build_list_array(np.bincount(owner_ids, minlength=size), gram_counts)


def _validate_order(order: int) -> None:
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"an n-gram has 1 to {MAX_ORDER} bytes, not {order}")


def _encode_texts(texts: pa.Array, encoder: TextEncoder) -> tuple[bytes, np.ndarray]:
    """Encode each text with a trailing ``BOUNDARY``; return the concatenated bytes and lengths."""
    encoded = [encoder(text) + BOUNDARY for text in texts.to_pylist()]
    return b"".join(encoded), np.fromiter(map(len, encoded), np.int64)


def _iter_ngram_batches(stream: bytes, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, n-grams) in bounded batches, with one n-gram ending at each byte."""
    padded = np.frombuffer(BOUNDARY * order + stream, np.uint8)
    for start in range(0, len(stream), _BYTES_AT_ONCE):
        window = padded[start : start + order + _BYTES_AT_ONCE]
        # BOUNDARY has all bits set, so ORing with this mask turns the bytes before it into padding.
        after_boundary = np.roll(window == BOUNDARY[0], 1) * np.uint8(BOUNDARY[0])
        grams = np.zeros((len(window), 8), np.uint8)
        for lag in range(order):
            grams[:, lag] = window
            window = np.roll(window, 1) | after_boundary
        grams[:, order] = 1
        yield start, grams[order:].view("<i8").ravel()
