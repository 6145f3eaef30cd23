"""Pack tokenised documents into fixed-length sequences, using shortest-pack-first packing.

The plan is computed from the length histogram alone (Krell et al., "Efficient sequence packing
without cross-contamination", 2021), so its size depends on the sequence length and not on the
corpus. It is a list of patterns, each with the number of sequences that use it. Each chunk is then
assigned to a slot by its rank among chunks of the same length.

Token ids are stored in a binary column as four little-endian bytes each (``bpe.IdForm.BYTES``).
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popstrata.operators.ordered import with_running_sums
from popstrata.workspace import spill

_ID_BYTES = 4
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A layout of (chunk length, repeats) runs used by ``count`` sequences of ``filled`` tokens."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def with_piece(self, length: int, count: int) -> PackingPattern:
        """Return a pattern for ``count`` sequences, with a chunk of ``length`` tokens appended."""
        *prefix, (last_length, repeats) = self.runs
        runs = (
            (*prefix, (last_length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return PackingPattern(self.filled + length, runs, count)


def split_into_chunks(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each row's ``ids``, and split them only if they exceed ``capacity``.

    Returns ``doc_id``, ``doc_tokens``, ``start``, ``length`` and ``ids`` per chunk. Null or empty
    ``ids`` produce a single chunk containing only the end token.
    """

    def slice_chunk(start: Column) -> Column:
        ids = F.substring("ids", start * _ID_BYTES + 1, capacity * _ID_BYTES)
        return F.struct(start.cast("long").alias("start"), ids.alias("ids"))

    terminated_ids = F.concat(F.coalesce("ids", F.lit(b"")), _token_id_to_bytes(end_id))
    starts = F.sequence(F.lit(0), _token_count() - 1, F.lit(capacity))
    num_tokens = _token_count().cast("long")
    return (
        encoded.select("doc_id", terminated_ids.alias("ids"))
        .select(
            "doc_id",
            num_tokens.alias("doc_tokens"),
            F.inline_outer(F.transform(starts, slice_chunk)),
        )
        .select("doc_id", "doc_tokens", "start", num_tokens.alias("length"), "ids")
    )


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks that have ``doc_id``, ``start`` and ``length``.

    Sequence ids start at 0, and each sequence's chunks are contiguous from offset 0. Chunks of
    equal length are assigned in ``doc_id`` and ``start`` order, with ties broken arbitrarily.
    Raises ``ValueError`` if any length is not between 1 and ``capacity``.
    """
    chunks = spill(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are empty or longer than {capacity} tokens"
        )
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, capacity))
    )

    rows = chunks.select(F.struct("*").alias("row"), "length", "doc_id", "start")
    rows = rows.withColumn("pieces", F.lit(1))
    order = {"doc_id": F.asc, "start": F.asc}
    ranked = with_running_sums(
        rows, ["length"], order, ["pieces"], sum(histogram.values())
    )
    rank = F.col("pieces_before")
    rank_in_slot = (rank - F.col("first_rank")).alias("place")
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .select("*", rank_in_slot)
        .select(
            "row.*",
            F.expr("first_sequence + place div repeats").alias("sequence_id"),
            F.expr("first_offset + place % repeats * length").alias("offset"),
        )
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return the concatenated ``ids`` and chunk start ``offsets`` for each ``sequence_id``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    ids = F.expr("listagg(ids) within group (order by offset)").alias("ids")
    padded = F.rpad("ids", capacity * _ID_BYTES, _token_id_to_bytes(pad_id))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(ids, F.sort_array(F.collect_list("offset")).alias("offsets"))
        .withColumn(
            "ids",
            F.when(F.bit_count(_token_count()) == 1, F.col("ids")).otherwise(padded),
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign chunk lengths in descending order, each to the shortest packs it fits in."""
    packs: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0].filled + length <= capacity:
                shortest = heapq.heappop(packs)
                num_assigned = min(shortest.count, remaining)
                heapq.heappush(packs, shortest.with_piece(length, num_assigned))
                if num_assigned < shortest.count:
                    heapq.heappush(
                        packs, shortest._replace(count=shortest.count - num_assigned)
                    )
            else:
                # No existing pack fits this length, so each new pack can be filled in one step.
                repeats = min(capacity // length, remaining)
                new_pack = PackingPattern(
                    length * repeats, ((length, repeats),), remaining // repeats
                )
                num_assigned = new_pack.count * repeats
                heapq.heappush(packs, new_pack)
            remaining -= num_assigned
    return sorted(packs, reverse=True)


def _token_count() -> Column:
    return (F.length("ids") / _ID_BYTES).cast("int")


def _token_id_to_bytes(token_id: int) -> Column:
    return F.lit(token_id.to_bytes(_ID_BYTES, "little"))


def _build_slot_table(patterns: Iterable[PackingPattern]) -> pa.Table:
    """Build one row per pattern run, with its chunk rank range, first sequence id and offset."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += pattern.count * repeats
            slot = (
                length,
                first_rank,
                next_rank[length],
                repeats,
                first_sequence,
                offset,
            )
            slots.append(dict(zip(_SLOT_COLUMNS, slot, strict=True)))
            offset += length * repeats
        first_sequence += pattern.count
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
