"""Synthetic texts and edge-case rows for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.llm.tables import SCHEMAS
from tests.building import frame

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row digest text_hash fingerprint keep_id group_size kept place count ids length score spans"
    " host pattern blocks payload refers_to original vector point threshold perplexity n"
).split()

_SYLLABLES = {
    "aa": "ta ne ri lo mu sen par ki do ve".split(),
    "bb": "schü ach wö tz heit ung äu berg pf ich".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "ÉCOLE école \u00a0 \u2028 İ 😀 中文字 e\u0301",
    "nul \x00 inside",
    "x" * 30_000,
    " ".join(f"w{i % 977}" for i in range(60_000)),
]
# Every edge-case text, a duplicate row, a duplicate ID with different text, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, "another"),
    (None, "one"),
    (None, "nameless"),
]


def random_prose(rng: Random, num_words: int, lang: str = "aa") -> str:
    """Generate random text in a synthetic language, weighted towards short words."""
    syllable_counts = rng.choices([1, 2, 3], [5, 3, 1], k=num_words)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame with clashing columns from (id, text[, lang]) tuples."""
    records = [dict(zip(("doc_id", "text", "lang"), row, strict=False)) for row in rows]
    return with_clashing_columns(
        frame(spark, records, SCHEMAS["documents"])
    ).repartition(3)


def write_table(spark: SparkSession, data_dir: Path, table: str, rows: Iterable) -> str:
    """Write a corpus table to ``data_dir`` as Parquet and return the directory path."""
    df = with_clashing_columns(frame(spark, rows, SCHEMAS[table]))
    df.write.parquet(str(data_dir / f"{table}.parquet"))
    return str(data_dir)


def write_documents(spark: SparkSession, data_dir: Path, rows: Iterable[tuple]) -> str:
    """Write :func:`make_documents` output to ``data_dir`` as Parquet and return the directory path."""
    make_documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)
