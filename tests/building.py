"""Test helpers for building DataFrames and input tables and inspecting Spark execution."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from popstrata.sources.inputs import SCHEMAS


def make_timestamp(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(**offset)


def _to_arrow_table(rows: Iterable[Sequence | Mapping], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        r if isinstance(r, Mapping) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    return spark.createDataFrame(_to_arrow_table(rows, schema_ddl))


def write_input(
    data_dir: Path | str, table: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Append ``rows`` to an input table as a new Parquet file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(rows, SCHEMAS[table]), table_dir / f"part-{part_index}.parquet"
    )


def read_rows(data_dir: Path | str, table: str) -> list[dict]:
    """Read an input table as dicts that can be passed to :func:`write_input`."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def failing(rows: DataFrame) -> DataFrame:
    """Wrap ``rows`` so that evaluating it raises an error in a task."""
    return rows.where(
        F.assert_true(F.spark_partition_id() < 0, "made to fail").isNull()
    )


def inject_task_failure(rows: DataFrame) -> DataFrame:
    """Wrap ``rows`` so that partition 0 fails after its last row and succeeds on retry."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        task = TaskContext.get()
        if task.partitionId() == 0 and task.attemptNumber() == 0:
            raise ConnectionError("made to fail once")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override the session configuration for the duration of a ``with`` block."""
    original = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def max_partition_rows(rows: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
