"""Input tables: Parquet files or directories named ``<table>.parquet`` in one data directory."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.sources.files import Folder

_CELL_SCHEMA = (
    "d1c string, d1n string, d2c string, d2n string, d3c string, d3n string,"
    " mc string, mn string, nc string, nn string, v string"
)

SCHEMAS = {
    "populacao_raw": _CELL_SCHEMA,
    "indicadores_raw": f"dataset string, loaded_at timestamp, d4c string, d4n string, {_CELL_SCHEMA}",
    "api_responses": (
        "response_id bigint, run_date date, request_path string, fetched_at timestamp,"
        " http_status int, body string"
    ),
    "populacao_revisions": (
        "revision_id bigint, published_at timestamp, received_at timestamp, change_type string,"
        " d1c string, d1n string, d2n string, v string, remark string"
    ),
    "territories": (
        "territory_code string, territory_name string, level_code string, parent_code string"
    ),
    "boundary_changes": (
        "change_id bigint, effective_year int, change_kind string, old_code string,"
        " new_code string, share_bp int"
    ),
    "federal_units": (
        "state_code string, state_name string, state_tag string, region_code string,"
        " region_name string"
    ),
    "dataset_catalog": "dataset string, is_enabled boolean, allows_negative boolean",
}

# Process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
_BYTES_PER_BATCH = 256 * 1024**3


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        posixpath.join(data_dir, f"{table}.parquet")
    )


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, partitioned or not, as a stream of its existing and new files."""
    name = f"{table}.parquet"
    folder = Folder(spark, data_dir)
    if not folder.has(name):
        raise FileNotFoundError(posixpath.join(data_dir, name))
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    path = posixpath.join(data_dir, "{" + name + "}" if folder.has_file(name) else name)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", _BYTES_PER_BATCH
    )
    return reader.parquet(path)


def input_fingerprint(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a hash that changes whenever one of the table's files is added, removed or rewritten.

    Store it with derived data to detect staleness. Only file metadata is read.
    """
    options = {"recursiveFileLookup": True}
    files = spark.read.load(
        posixpath.join(data_dir, f"{table}.parquet"), "binaryFile", **options
    )
    metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(F.zeroifnull(metadata_hash))).first()[0]
