"""Jobs that run each operator on its full table and return a report comparable across runs.

Each job takes ``(spark, data_dir)``. Large outputs are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.llm import bpe, packing, pii, warc
from popstrata.llm.exact_dedup import find_duplicate_groups
from popstrata.llm.neighbours import nearest_neighbours
from popstrata.llm.pii_patterns import PATTERN_KINDS
from popstrata.llm.quality import score_quality
from popstrata.llm.simhash import find_near_duplicate_groups
from popstrata.llm.tables import default_tokenizer_path, read_table
from popstrata.llm.toxicity import train_toxicity
from popstrata.llm.wrappers import extract_main_text
from popstrata.operators.lookup import lookup_join
from popstrata.workspace import new_scratch_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1

# DuckDB equivalent of exact_duplicates.
EXACT_DUPLICATES_SQL = r"""
with digests as (
    select doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
    from documents
)
select doc_id,
    min(doc_id) over copies as keep_id,
    count(*) over copies as group_size,
    doc_id is not distinct from min(doc_id) over copies as kept,
    text_sha256
from digests
window copies as (partition by text_sha256)
"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site templates and boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the 20% ``held_out`` split are never used."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scores = train_toxicity(lookup_join(docs, labels, ["doc_id"], "inner")).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "log_ratio",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    docs = read_table(spark, data_dir, "documents")
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(
        docs, tokenizer or default_tokenizer_path(), form=bpe.TokenIdFormat.TEXT
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.transform(spans, format_span), ",")

    return pii.find_personal_data(docs, pii.train_tagger(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity, its language's threshold and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, read_trusted_ids(spark, data_dir)).drop("text_hash")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_report(read_table(spark, data_dir, "documents"), tokenizer)


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``folder``, then read back and summarise the payloads."""
    folder = folder or new_scratch_path(spark, "warc")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        warc.read_records(index, folder)
        .withColumns(payload_stats)
        .drop("payload", "url")
    )
    resolved = warc.resolve_revisits(records, list(payload_stats))
    return resolved.select("page_id", *payload_stats, "record_type", "refers_to")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical id and size of each document's exact-duplicate group."""
    groups = find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` of each document labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def build_packing_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``, replacing each chunk's token ids with a checksum."""
    encoded = bpe.encode(
        docs, tokenizer or default_tokenizer_path(), form=bpe.TokenIdFormat.BYTES
    )
    chunks = packing.split_into_chunks(
        encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    ).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_chunks_to_sequences(chunks, SEQUENCE_TOKENS)
