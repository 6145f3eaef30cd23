"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is checkpointed as Parquet in the shared directory and read back as the next stage's
``docs``, so losing an executor only requires recomputing part of one stage.

All stages except the last preserve the columns of ``docs``. The first stage drops null texts and
texts with no words, and the second drops duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.llm.exact_dedup import drop_exact_duplicates
from popstrata.llm.jobs import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    build_packing_report,
    read_trusted_ids,
)
from popstrata.llm.pii import redact, train_tagger
from popstrata.llm.quality import drop_low_quality
from popstrata.llm.simhash import drop_near_duplicates
from popstrata.llm.tables import read_table
from popstrata.workspace import spill


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a model trained on the trusted documents."""
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``."""
    return redact(docs, train_tagger(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return build_packing_report(docs)


PIPELINE_STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing report."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs
