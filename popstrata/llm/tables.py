"""Corpus tables, stored in one data directory as files or directories named ``<table>.parquet``."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table expected to have the columns in ``SCHEMAS``, preserving any extra columns."""
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
