"""Test that sequence packing preserves tokens, respects capacity and matches worst-fit decreasing."""

from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from popstrata.llm.jobs import packed_pieces
from popstrata.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    assign_chunks_to_sequences,
    plan_patterns,
)
from popstrata.llm.tables import default_tokenizer_path
from tests.building import frame, max_partition_rows
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, with_clashing_columns, write_documents


def ids_to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def collect_and_check_sequences(assigned_df, capacity):
    """Return each sequence's chunks in offset order, asserting they are contiguous and fit."""
    sequences = defaultdict(list)
    for chunk in assigned_df.orderBy("offset").collect():
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for chunks in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in chunks), initial=0
        )
        assert (
            offsets == [chunk.offset for chunk in chunks] and total_length <= capacity
        )
    return sequences


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_worst_fit_decreasing(seed):
    rng = Random(seed)
    lengths = rng.choices(rng.sample(range(1, 65), rng.randint(1, 40)), k=300)
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        pack_lengths.sort()
        pack_lengths.append(
            length
            + (
                pack_lengths.pop(0)
                if pack_lengths and pack_lengths[0] + length <= 64
                else 0
            )
        )

    patterns = plan_patterns(Counter(lengths), 64)
    planned_counts = Counter()
    for pattern in patterns:
        planned_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert planned_counts == Counter(lengths)
    assert sorted(p.filled for p in patterns for _ in range(p.count)) == sorted(
        pack_lengths
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_patterns({length: 10**12 // length for length in range(1, 2049)}, 2048)
        )
        < 6_200
    )


def test_sequences_contain_every_token_once_and_in_order(spark, at_any_size):
    rng = Random(1)
    sizes = [0, 15, 16, 31, 100, *[4] * 150, *rng.choices(range(40), k=100)]
    rows = [
        (n, [rng.randrange(2, 99) for _ in range(size)]) for n, size in enumerate(sizes)
    ]
    rows += [rows[3], (None, None)]
    encoded = [(n, None if ids is None else ids_to_bytes(ids)) for n, ids in rows]
    chunks = split_into_chunks(
        frame(spark, encoded, "doc_id int, ids binary"), 16, end_id=1
    )
    assigned_df = assign_chunks_to_sequences(chunks, 16)
    sequences = collect_and_check_sequences(assigned_df, 16)

    rows_with_eos = [(doc_id, [*(ids or []), 1]) for doc_id, ids in rows]
    chunk_starts = [
        (n, ids, start) for n, ids in rows_with_eos for start in range(0, len(ids), 16)
    ]
    expected = [
        (n, len(ids), start, ids_to_bytes(ids[start : start + 16]))
        for n, ids, start in chunk_starts
    ]
    assert_same_rows(
        assigned_df.select("doc_id", "doc_tokens", "start", "ids"), expected
    )
    for sequence in assemble_sequences(assigned_df, 16, pad_id=300).collect():
        ids = b"".join(chunk.ids for chunk in sequences[sequence.sequence_id])
        padding = 0 if len(ids) // 4 in (1, 2, 4, 8) else 16 - len(ids) // 4
        assert sequence.ids == ids + ids_to_bytes([300] * padding)


def test_equal_length_chunks_are_ranked_without_partition_skew(spark, as_if_large):
    chunks = with_clashing_columns(spark.range(4_000, numPartitions=4).toDF("doc_id"))
    assigned_df = assign_chunks_to_sequences(
        chunks.withColumns({"start": F.lit(0), "length": F.lit(5)}), 16
    )
    assert max_partition_rows(assigned_df) < 2_000
    assert len(collect_and_check_sequences(assigned_df, 16)) == 1_334


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="longer than 16"):
        assign_chunks_to_sequences(
            frame(spark, [(1, 0, 17)], "doc_id int, start int, length int"), 16
        )


def test_report_includes_checksum_for_every_chunk(spark, tmp_path):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            checksum = zlib.crc32(ids_to_bytes(chunk))
            expected.append((doc_id, start, len(chunk), checksum, len(ids)))
    report = packed_pieces(spark, write_documents(spark, tmp_path, EDGE_CASE_ROWS))
    assert_same_rows(report.drop("sequence_id", "offset"), expected)
    collect_and_check_sequences(report, 2048)
