"""Versioned tables that can be overwritten while they are being read.

Spark's overwrite mode clears the directory before writing, so a failed job leaves no table, and a
table cannot be rebuilt from its own rows. Here every write goes to a new directory, and a manifest,
committed last, lists the directories that make up the new version::

    <root>/silver/populacao_silver/v0-3f9c21aa/part-00000-....parquet
    <root>/silver/populacao_silver/v1-b7e04d12/part-00000-....parquet
    <root>/silver/populacao_silver/_versions/0000000000.json
    <root>/silver/populacao_silver/_versions/0000000001.json

Data files are never moved or deleted, so earlier versions stay readable. Each table supports only
one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from popstrata.sources.files import Folder
from popstrata.workspace import new_scratch_path, empty_dataframe

Labels = Mapping[str, str | int | None]

_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 64
# Each open Parquet file buffers its current row group in memory.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(16 * 1024 * 1024)}
_SPLITS_PER_PARTITION = 16

# Each session's original config value, stored once per active write as a reference count.
_saved_settings: dict[SparkSession, list[str | None]] = {}
_settings_lock = Lock()


class SchemaConflictError(ValueError):
    """The incoming schema is incompatible with the table's schema."""


@dataclass(frozen=True)
class Layout:
    """A table's storage layout. ``partition_by`` must name a column of non-empty strings."""

    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``labels`` holds custom metadata set by the writer."""

    number: int
    published_at: float
    folders: list[str]
    schema_json: str
    layout: Layout
    labels: Labels

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))


class Table:
    """A versioned table in a directory. ``layout`` applies to writes; reads need only the path."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout or Layout()
        self._notes = Folder(spark, posixpath.join(path, "_versions"))

    def current(self) -> Version | None:
        """Return the latest version, or None if nothing has been committed yet."""
        count = self._version_count()
        return self._load(count - 1) if count else None

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self._load(number) for number in range(self._version_count())]

    def version(self, as_of: int | datetime | None = None) -> Version:
        """Return the version as of a version number or timestamp, defaulting to the latest."""
        if as_of is None:
            version = self.current()
        elif isinstance(as_of, datetime):
            numbers = range(self._version_count())
            count = bisect_right(
                numbers, as_of.timestamp(), key=lambda n: self._load(n).published_at
            )
            version = self._load(count - 1) if count else None
        else:
            version = None if self._lacks(as_of) else self._load(as_of)
        if version is None:
            raise FileNotFoundError(
                f"{self.path} has no version {'yet' if as_of is None else as_of}"
            )
        return version

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return self._paths(self.version(), partitions)

    def read(
        self,
        as_of: int | datetime | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a :meth:`version`. If ``partitions`` is given, others are pruned before listing."""
        version = self.version(as_of)
        paths = self._paths(version, partitions)
        if not paths:
            return empty_dataframe(self.spark, version.schema)
        reader = self.spark.read.format(version.layout.file_format).schema(
            version.schema
        )
        if version.layout.partition_by:
            # Partitions may come from different writes, and so have different parent directories.
            reader = reader.options(
                basePath=self.path, ignoreInvalidPartitionPaths=True
            )
        return (
            reader.options(**version.layout.options)
            .load(paths)
            .select(*version.schema.names)
        )

    def overwrite(
        self, df: DataFrame, *, merge_schema: bool = False, labels: Labels | None = None
    ) -> Table:
        """Overwrite the table's data and schema.

        With ``merge_schema``, existing columns are kept and come first, filled with nulls if
        missing from ``df``. Their types cannot change.
        """
        previous = self.current()
        if merge_schema:
            df = _conform_to_schema(df, previous, may_add=True)
        return self._publish(replace(self._write(previous, df), labels=labels or {}))

    def append(self, df: DataFrame, most_folders: int = 256) -> Table:
        """Append rows, compacting a table or partition once it has ``most_folders`` directories."""
        previous = self.current()
        existing_folders = self._folders_to_keep(previous)
        folder_counts = Counter(map(_parse_partition_value, existing_folders))
        to_compact = {
            partition
            for partition, count in folder_counts.items()
            if count >= most_folders
        }
        if to_compact:
            existing_df = self.read(
                partitions=to_compact if self.layout.partition_by else None
            )
            df = existing_df.unionByName(df, allowMissingColumns=True)
        staged = self._write(previous, _conform_to_schema(df, previous))
        return self._publish(
            staged, kept=_exclude_partitions(existing_folders, to_compact)
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str] = ()
    ) -> Table:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``partitions``.

        Files in all remaining partitions are carried over unchanged.
        """
        if not self.layout.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        previous = self.current()
        existing_folders = self._folders_to_keep(previous)
        staged = self._write(previous, _conform_to_schema(df, previous))
        replaced = {*partitions, *map(_parse_partition_value, staged.folders)}
        return self._publish(
            staged, kept=_exclude_partitions(existing_folders, replaced)
        )

    def clear(self, schema: str | StructType) -> Table:
        """Commit an empty version with the given schema."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        number = _next_version_number(self.current())
        return self._publish(
            Version(number, time.time(), [], struct_type.json(), self.layout, {})
        )

    def ensure(self, schema: str | StructType) -> Table:
        """Create an empty table with the given schema if the table does not exist."""
        return self if self.current() else self.clear(schema)

    def restore(self, as_of: int | datetime) -> Table:
        """Restore an earlier version as a new commit. Intermediate versions stay readable."""
        number = _next_version_number(self.current())
        return self._publish(
            replace(self.version(as_of), number=number, published_at=time.time())
        )

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List directories unused by the latest ``keep_versions`` versions, for retention cleanup."""
        if keep_versions < 1:
            raise ValueError("the current version has to be kept")
        history = self.history()
        in_use = {
            folder for version in history[-keep_versions:] for folder in version.folders
        }
        all_folders = {folder for version in history for folder in version.folders}
        return [
            posixpath.join(self.path, folder) for folder in sorted(all_folders - in_use)
        ]

    def _folders_to_keep(self, previous: Version | None) -> list[str]:
        folders = previous.folders if previous else []
        if folders and previous.layout != self.layout:
            raise ValueError(
                f"{self.path} is stored as {previous.layout}: overwrite it first"
            )
        return folders

    def _write(self, previous: Version | None, df: DataFrame) -> Version:
        """Stage ``df`` in a new directory, invisible to readers until the version is committed."""
        layout = self.layout
        number = _next_version_number(previous)
        name = f"v{number}-{uuid.uuid4().hex[:8]}"
        path = posixpath.join(self.path, name)
        if layout.partition_by:
            writer = df.write.partitionBy(layout.partition_by).options(
                **_SMALL_ROW_GROUPS
            )
            with _enable_concurrent_writers(df.sparkSession):
                writer.save(path, layout.file_format, **layout.options)
            folders = [
                f"{name}/{partition}" for partition in Folder(self.spark, path).names()
            ]
        else:
            df.write.save(path, layout.file_format, **layout.options)
            folders = [name]
        return Version(number, time.time(), folders, df.schema.json(), layout, {})

    def _publish(self, version: Version, kept: Collection[str] = ()) -> Table:
        manifest = asdict(replace(version, folders=[*kept, *version.folders]))
        self._notes.publish_text(
            _manifest_name(version.number), json.dumps(manifest, indent=1)
        )
        return self

    def _lacks(self, number: int) -> bool:
        return not self._notes.has(_manifest_name(number))

    def _version_count(self) -> int:
        """Count the contiguous versions by exponential search; streams commit too many to list."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=self._lacks
        )

    def _load(self, number: int) -> Version:
        manifest = json.loads(self._notes.read_text(_manifest_name(number)))
        return Version(**{**manifest, "layout": Layout(**manifest["layout"])})

    def _paths(self, version: Version, partitions: Collection[str] | None) -> list[str]:
        folders = version.folders
        if partitions is not None:
            if not version.layout.partition_by:
                raise ValueError(f"{self.path} is not partitioned")
            requested = set(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in requested
            ]
        return [posixpath.join(self.path, folder) for folder in folders]


class Lake:
    """A collection of tables stored as ``<root>/<layer>/<name>``.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark, "lake")
        self.file_format = file_format

    def path(self, name: str) -> str:
        """Return the directory for ``name``, such as 'silver/populacao_silver'."""
        return posixpath.join(self.root, name)

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to the table ``name``, which may not exist yet."""
        return Table(
            self.spark, self.path(name), Layout(self.file_format, {}, partition_by)
        )


def repartition_for_write(
    df: DataFrame, partition_by: str, partition_count: int
) -> DataFrame:
    """Rebalance ``df`` into small tasks if ``partition_count`` reaches the concurrent writer limit.

    At that limit, tasks fall back to sorting. The key is salted to split large partitions.
    """
    if partition_count < _MAX_CONCURRENT_WRITERS:
        return df
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(_SPLITS_PER_PARTITION))
    return (
        df.withColumn("_piece", salt)
        .hint("rebalance", partition_by, "_piece")
        .drop("_piece")
    )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one file open per output partition and write without sorting.

    By default a task first sorts all its rows by partition, which takes tens of times their on-disk
    size. Spark has no per-write option, so the session config is raised until all overlapping
    writes have finished.
    """
    with _settings_lock:
        active_writes = _saved_settings.setdefault(spark, [])
        original = (
            active_writes[0]
            if active_writes
            else spark.conf.get(_CONCURRENT_WRITERS_KEY, None)
        )
        spark.conf.set(
            _CONCURRENT_WRITERS_KEY, max(int(original or 0), _MAX_CONCURRENT_WRITERS)
        )
        active_writes.append(original)
    try:
        yield
    finally:
        with _settings_lock:
            active_writes.pop()
            if not active_writes:
                del _saved_settings[spark]
                if original is None:
                    spark.conf.unset(_CONCURRENT_WRITERS_KEY)
                else:
                    spark.conf.set(_CONCURRENT_WRITERS_KEY, original)


def _next_version_number(previous: Version | None) -> int:
    return previous.number + 1 if previous else 0


def _manifest_name(number: int) -> str:
    return f"{number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("=")[2])


def _exclude_partitions(folders: list[str], partitions: set[str]) -> list[str]:
    return [
        folder for folder in folders if _parse_partition_value(folder) not in partitions
    ]


def _conform_to_schema(
    df: DataFrame, version: Version | None, may_add: bool = False
) -> DataFrame:
    """Align ``df`` to the table schema, existing columns first. Names ignore case, as in Spark."""
    if version is None:
        return df
    unmatched_fields = {column.name.lower(): column for column in df.schema}
    columns = []
    for target in version.schema:
        source = unmatched_fields.pop(target.name.lower(), None)
        if source is None:
            columns.append(F.lit(None).cast(target.dataType).alias(target.name))
        elif source.dataType.simpleString() == target.dataType.simpleString():
            columns.append(F.col(source.name).alias(target.name))
        else:
            raise SchemaConflictError(
                f"{target.simpleString()} cannot take {source.dataType.simpleString()}"
            )
    new_columns = [column.name for column in unmatched_fields.values()]
    if new_columns and not may_add:
        raise SchemaConflictError(
            f"the stored table lacks {', '.join(new_columns)}; merge the schemas"
        )
    return df.select(*columns, *new_columns)
