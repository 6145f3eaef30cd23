"""Small helpers for tasks that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    lengths: Iterable[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    """``values``, cut into consecutive lists of these ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def chunk_ranges(sizes: np.ndarray, target: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose sizes add up to ``target``, plus one item at most."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``target`` bytes of the text ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in chunk_ranges(sizes, target):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    size: Callable[[pa.RecordBatch], int],
    target: int,
) -> Iterator[pa.Table]:
    """The same rows in tables that are closed once the ``size`` of their batches is ``target``."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += size(batch)
        if total >= target:
            yield pa.Table.from_batches(held)
            held, total = [], 0
    if held:
        yield pa.Table.from_batches(held)


def extend_schema(schema: StructType, columns: str) -> StructType:
    """``schema``, followed by the ``columns`` of a DDL text."""
    return StructType([*schema, *StructType.fromDDL(columns)])
