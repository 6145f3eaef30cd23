"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is held only in an executor's memory or on its disk, so losing one costs a task retry.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

_Result = TypeVar("_Result")

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 32


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="popstrata-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return posixpath.join(get_scratch_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimiser knows is empty, so joins with it can be eliminated."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` and return it with its lineage truncated."""
    get_scratch_folder(frame.sparkSession)
    return frame.checkpoint()


def spill(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise ``frame`` as Parquet, truncating its lineage and resetting its size estimate.

    A :func:`checkpoint` inherits its plan's size estimate. Iterative self-joins square that
    estimate on every iteration, until planning takes longer than execution.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "spill")
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class MeasuredCheckpoint:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    row_count: int
    size_bytes: int
    flagged_count: int
    listed: list

    def narrowed(self, frame: DataFrame) -> MeasuredCheckpoint:
        """Wrap a filter or projection of this DataFrame, keeping the metrics as upper bounds."""
        return replace(self, frame=frame)


def measure(
    frame: DataFrame,
    flag: Column | None = None,
    listing: Column | str | None = None,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> MeasuredCheckpoint:
    """Materialise ``frame`` with ``store``, observing its row count, size and ``flag`` matches.

    Also collects the distinct values of ``listing``, which must have low cardinality, such as
    years or partition values.
    """
    observation = Observation()
    stored = store(
        frame.observe(
            observation,
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(_estimate_row_bytes(frame.schema)), F.lit(0)).alias(
                "size_bytes"
            ),
            F.count_if(F.lit(False) if flag is None else flag).alias("flagged_count"),
            (F.array() if listing is None else F.collect_set(listing)).alias("listed"),
        )
    )
    return MeasuredCheckpoint(stored, **observation.get)


def side_by_side(
    spark: SparkSession, actions: Sequence[Callable[[], _Result]]
) -> list[_Result]:
    """Run independent Spark actions concurrently; wait for all, then raise the first error, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in bytes in a join hash table."""
    size = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(schema)).cast("long")
    for field in schema:
        dtype = field.dataType
        if isinstance(dtype, ArrayType) and not isinstance(
            dtype.elementType, _VARIABLE_WIDTH_TYPES
        ):
            size += _BYTES_PER_ROW + _BYTES_PER_FIELD * F.zeroifnull(
                F.array_size(field.name)
            )
        elif isinstance(dtype, _VARIABLE_WIDTH_TYPES):
            size += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return size
