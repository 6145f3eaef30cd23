"""Streaming sinks that store their checkpoints in the lake."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from popstrata.sources.lake import Lake

Trigger = Mapping[str, bool | str]

CHECKPOINT_FOLDER = "progress"
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})


def append_stream(
    df: DataFrame, lake: Lake, name: str, trigger: Trigger
) -> StreamingQuery:
    """Append each row exactly once to the directory ``name`` using Spark's built-in file sink."""
    return (
        _build_stream_writer(df, lake, name, trigger)
        .format(lake.file_format)
        .start(lake.path(name))
    )


def read_appended(lake: Lake, name: str, like: DataFrame) -> DataFrame:
    """Read the rows committed by :func:`append_stream`, using the schema of ``like``."""
    return (
        lake.spark.read.schema(like.schema)
        .format(lake.file_format)
        .load(lake.path(name))
    )


def apply_batches(
    df: DataFrame,
    lake: Lake,
    name: str,
    batch_fn: Callable[[DataFrame], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``batch_fn`` on each micro-batch. The last batch is replayed after a crash."""
    return (
        _build_stream_writer(df, lake, name, trigger)
        .foreachBatch(lambda batch, _: batch_fn(batch))
        .start()
    )


def materialise_aggregate(
    df: DataFrame, lake: Lake, name: str, trigger: Trigger
) -> StreamingQuery:
    """Overwrite the table ``name`` with a small streaming aggregate on each micro-batch."""
    table = lake.table(name).ensure(df.schema)
    writer = _build_stream_writer(df, lake, name, trigger).outputMode("complete")
    return writer.foreachBatch(lambda batch, _: table.overwrite(batch)).start()


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for the streaming queries to terminate, stopping all of them on failure."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _build_stream_writer(
    df: DataFrame, lake: Lake, name: str, trigger: Trigger
) -> DataStreamWriter:
    checkpoint_path = lake.path(f"{CHECKPOINT_FOLDER}/{name}")
    return df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )
