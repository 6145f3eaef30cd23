"""Write web archives (WARC) and read them through an index.

The writer stores each record's file, offset, length, URL and digest in a Parquet index. To read,
filter that index like any table: the selected records are sorted by file and offset, nearby records
are coalesced into one byte range, and only those ranges are fetched. No archive is ever scanned.

Tasks access the archives through PyArrow, so the folder must be on a file system it supports.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from popstrata.llm.batches import coalesce_batches, lengths_to_offsets, split_batches
from popstrata.llm.rows import text_or_empty
from popstrata.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from popstrata.operators.lookup import lookup_join
from popstrata.sources.files import Folder
from popstrata.workspace import shuffle_partitions, spill

_PAGE_SCHEMA = (
    "page_id bigint, url string, record_type string, digest string, refers_to bigint"
)
INDEX_SCHEMA = f"{_PAGE_SCHEMA}, file string, offset bigint, length bigint"
_PAYLOAD_BYTES_PER_BATCH = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Write one record per row to archives of about ``file_bytes``, and return their stored index.

    The payload is ``html`` in UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a response record and the
    others get revisit records. Null ids sort last; rows tied for the smallest id are all responses.

    ``folder`` must not already contain an index. Files are published atomically under
    content-addressed names, so task retries are safe. Only indexed files belong to the archive.
    """
    root_uri = Folder(pages.sparkSession, folder).uri
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    pages_with_refs = lookup_join(hashed_pages, originals, ["digest"]).withColumn(
        "refers_to", refers_to
    )

    def compress_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        gzip_members = [
            build_page_record(**page, date=timestamp) for page in batch.to_pylist()
        ]
        return batch.drop_columns("payload").append_column("member", gzip_members)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = map(
            compress_batch, split_batches(batches, "payload", _PAYLOAD_BYTES_PER_BATCH)
        )
        for table in coalesce_batches(
            records, lambda batch: batch["member"].nbytes, file_bytes
        ):
            gzip_members = table["member"].to_pylist()
            gzip_members.insert(0, build_warcinfo_record(timestamp, gzip_members[0]))
            offsets = lengths_to_offsets([len(member) for member in gzip_members])[1:]
            yield from (
                table.drop_columns("member")
                .append_column(
                    "file", pa.repeat(_publish(root_uri, gzip_members), len(table))
                )
                .append_column("offset", [offsets[:-1]])
                .append_column("length", [offsets[1:] - offsets[:-1]])
                .to_batches()
            )

    index_schema = StructType.fromDDL(INDEX_SCHEMA)
    writer_schema = StructType(
        [field for field in index_schema if field.name != "record_type"]
    )
    written = pages_with_refs.drop("original", "copies").mapInArrow(
        write_partition, writer_schema
    )
    record_type = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    index = written.withColumn("record_type", record_type).select(*index_schema.names)
    index.write.parquet(posixpath.join(folder, "index"))
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the archives in ``folder``. ``file`` paths are relative to that folder."""
    return spark.read.schema(INDEX_SCHEMA).parquet(posixpath.join(folder, "index"))


def include_revisit_targets(selected: DataFrame, index: DataFrame) -> DataFrame:
    """Return the ``selected`` index rows plus the response rows that their revisits refer to."""
    target_keys = (
        selected.where("record_type = 'revisit'")
        .select("refers_to", "digest")
        .distinct()
    )
    join_keys = ["page_id", "digest"]
    return (
        lookup_join(index, target_keys.toDF(*join_keys), join_keys, "semi")
        .unionByName(selected)
        .distinct()
    )


def read_records(
    selected: DataFrame,
    folder: str,
    *,
    gap_bytes: int = 256 << 10,
    range_bytes: int = 4 << 20,
) -> DataFrame:
    """Read the records at the ``file``, ``offset`` and ``length`` of the ``selected`` index rows.

    Every column comes from the archive: ``page_id``, ``url``, ``record_type``, ``digest``,
    ``refers_to``, and ``payload``, which is null for a revisit. The URL is percent-encoded, or
    'about:blank' if it was missing. Records at most ``gap_bytes`` apart are coalesced into a
    single read of up to ``range_bytes``.
    """
    spark = selected.sparkSession
    root_uri = Folder(spark, folder).uri
    spark_schema = StructType.fromDDL(f"{_PAGE_SCHEMA}, payload binary")
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(root_uri)
        locations = (
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        )
        for relative_path, file_locations in groupby(locations, itemgetter(0)):
            with fs.open_input_file(posixpath.join(path, relative_path)) as archive:
                spans = (
                    (offset, offset + length) for _, offset, length in file_locations
                )
                for group in coalesce_ranges(spans, gap_bytes, range_bytes):
                    range_start = group[0][0]
                    data = archive.read_at(group[-1][1] - range_start, range_start)
                    gzip_members = (
                        data[start - range_start : end - range_start]
                        for start, end in group
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(parse_record, gzip_members)), arrow_schema
                    )

    return (
        selected.select("file", "offset", "length")
        .repartitionByRange(shuffle_partitions(spark), "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, spark_schema)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, or null if that is not in ``records``."""
    records = spill(records)
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*columns)
    join_keys = ["refers_to", "digest"]
    response_lookup = responses.select(
        F.col("page_id").alias("refers_to"), "digest", *columns
    )
    targets = lookup_join(
        response_lookup, revisits.select(*join_keys).distinct(), join_keys, "semi"
    ).dropDuplicates(join_keys)
    return responses.unionByName(lookup_join(revisits, targets, join_keys))


def coalesce_ranges(
    spans: Iterable[tuple[int, int]], gap_bytes: int, range_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) spans so that nearby ones can be fetched in a single read."""
    group: list[tuple[int, int]] = []
    for start, end in spans:
        if group and (
            start - group[-1][1] > gap_bytes or end - group[0][0] > range_bytes
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _publish(root_uri: str, gzip_members: Sequence[bytes]) -> str:
    """Write one archive and return its path relative to ``root_uri``."""
    fs, path = _resolve_filesystem(root_uri)
    fs.create_dir(posixpath.join(path, "archives"))
    temp_path = posixpath.join(path, "archives", f".{uuid.uuid4().hex}")
    content_hash = hashlib.sha256()
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as archive:
        for member in gzip_members:
            archive.write(member)
            content_hash.update(member)
    relative_path = f"archives/{content_hash.hexdigest()[:32]}.warc.gz"
    fs.move(temp_path, posixpath.join(path, relative_path))
    return relative_path
