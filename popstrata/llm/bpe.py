"""Byte-level BPE tokenization using a sharded lookup table of distinct words.

Spark tasks split texts into words and store them in dictionary-encoded blocks: each block holds
its distinct words and a dictionary index per word position. The distinct words are shuffled into a
sharded word table, which encodes each word in the corpus once. The token IDs are then joined back
to the blocks and reassembled in document order. Decoding similarly joins each batch's distinct
token IDs to their vocabulary pieces and concatenates those in order.

One row per word would shuffle several times the corpus size, so words and IDs are shuffled as
compressed arrays, one per block and shard. Words are deduplicated within each block, so frequent
words do not cause shard skew.

The tokenizer file is read on the driver, so executors do not need a copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from enum import Enum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh32_intdigest

from popstrata.llm.batches import (
    extend_schema,
    coalesce_batches,
    build_list_array,
    lengths_to_offsets,
    chunk_ranges,
    split_batches,
)
from popstrata.llm.rows import text_or_empty
from popstrata.llm.vocabulary import Vocabulary
from popstrata.workspace import shuffle_partitions, spill

_TEXT_BYTES_PER_BATCH = 1 << 20
_BLOCK_BYTES = 64 << 20
_WORDS_PER_BATCH = 200_000
_IDS_PER_BATCH = 500_000
_REQUEST_BYTES_AT_ONCE = 8 << 20
_DECODE_REQUEST_SCHEMA = "id int, rows binary"


class TokenIdFormat(Enum):
    """Output format for a row's token IDs. Each value is the column's Spark SQL type."""

    LIST = "array<int>"
    # Packed little-endian int32 values, as used in training files.
    BYTES = "binary"
    # Comma-separated decimal integers.
    TEXT = "string"

    def of(self, ids: pa.ListArray) -> pa.Array:
        if self is TokenIdFormat.BYTES:
            return _build_binary_array(
                4 * np.asarray(ids.value_lengths()), np.asarray(ids.flatten(), "<i4")
            )
        return (
            ids
            if self is TokenIdFormat.LIST
            else pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
        )


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    form: TokenIdFormat = TokenIdFormat.LIST,
) -> DataFrame:
    """Tokenize each row's full text and return the ``keep`` columns, ``n_tokens`` and ``ids``.

    ``tokenizer_path`` must point to a byte-level BPE tokenizer that does not normalize its input.
    No special tokens are added, but any that appear literally in the text are mapped to their IDs.
    """
    schema = _columns(docs, keep, form)
    vocabulary = Vocabulary.read(tokenizer_path)
    return _encode_documents(
        docs, vocabulary, keep, lambda rows: [_flatten_encoded_rows(rows, form)], schema
    )


def decode(
    encoded_df: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` array and return the ``keep`` columns and ``text``.

    Special tokens are included in the output. Null and unknown IDs are skipped, and invalid UTF-8
    bytes become replacement characters.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_ranges(
                batch["ids"].value_lengths().to_numpy(), _IDS_PER_BATCH
            ):
                yield from _emit_decode_requests(batch.slice(start, end - start))

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    rows_df = encoded_df.select(F.struct(*keep).alias("row"), ids)
    vocabulary = Vocabulary.read(tokenizer_path)
    requests_df = rows_df.mapInArrow(build_requests, _DECODE_REQUEST_SCHEMA)
    form = TokenIdFormat.LIST
    decoded_df = _decode_rows(
        requests_df, vocabulary, form, _columns(encoded_df, keep, form)
    )
    return decoded_df.select(*keep, "text")


def round_trip(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    form: TokenIdFormat = TokenIdFormat.LIST,
) -> DataFrame:
    """Return the :func:`encode` columns plus the ``text`` that :func:`decode` would produce."""
    vocabulary = Vocabulary.read(tokenizer_path)
    requests_df = _encode_documents(
        docs, vocabulary, keep, _emit_decode_requests, _DECODE_REQUEST_SCHEMA
    )
    return _decode_rows(requests_df, vocabulary, form, _columns(docs, keep, form))


def _encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str],
    postprocess: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    output_schema: StructType | str,
) -> DataFrame:
    """Join word token IDs to the blocks and ``postprocess`` each batch of ``row`` and ``ids``."""
    shards = shuffle_partitions(docs.sparkSession)
    texts_df = docs.select(
        F.struct(*keep).alias("row"), text_or_empty().cast("binary").alias("text")
    )
    blocks_df = _build_word_blocks(texts_df, vocabulary, shards)
    responses_df = _build_word_table(
        blocks_df.select("block", F.inline("requests")), vocabulary, shards
    )

    def reassemble_rows(block: pa.Table, responses: pa.Table) -> pa.Table:
        shard_responses = (
            responses.sort_by("shard").select(["sizes", "ids"]).to_pylist()
        )
        sizes = np.concatenate(
            [_decompress_ints(response["sizes"]) for response in shard_responses]
        )
        ids = build_list_array(
            sizes,
            np.concatenate(
                [_decompress_ints(response["ids"]) for response in shard_responses]
            ),
        )
        entry_shards, entry_indices, word_counts = (
            _decompress_ints(block[name][0].as_py())
            for name in ("shards", "positions", "word_counts")
        )
        ids_by_entry = ids.take(np.argsort(np.argsort(entry_shards, kind="stable")))
        singletons = np.flatnonzero(entry_indices == entry_indices.max(initial=0))
        entry_indices[singletons] = np.minimum(
            entry_indices[singletons] + np.arange(len(singletons)), len(ids) - 1
        )
        word_offsets = lengths_to_offsets(word_counts)
        batches = []
        for start, end in chunk_ranges(word_counts, _WORDS_PER_BATCH):
            bounds = word_offsets[start : end + 1]
            ids_by_word = ids_by_entry.take(entry_indices[bounds[0] : bounds[-1]])
            ids_by_row = pa.ListArray.from_arrays(
                ids_by_word.offsets.take(bounds - bounds[0]), ids_by_word.values
            )
            rows = block["rows"][0].values[start:end]
            batches += postprocess(pa.record_batch({"row": rows, "ids": ids_by_row}))
        return pa.Table.from_batches(batches)

    return (
        blocks_df.drop("requests")
        .repartition(shards, "block")
        .groupBy("block")
        .cogroup(responses_df.repartition(shards, "block").groupBy("block"))
        .applyInArrow(reassemble_rows, output_schema)
    )


def _build_word_blocks(
    texts_df: DataFrame, vocabulary: Vocabulary, shards: int
) -> DataFrame:
    """Split each ``text`` into words and materialize the rows as dictionary-encoded blocks with IDs.

    Dictionary entries are sorted by descending frequency to keep the indices in ``positions``
    small. Singletons (words that occur once) come last, in text order, and share one index.
    The ``shards`` column holds each entry's shard, and ``requests`` each shard's entries in order.
    """

    def split_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"row": batch["row"], "words": vocabulary.split(batch["text"])}
        )

    def build_block(table: pa.Table) -> pa.RecordBatch:
        dict_encoded = (
            pc.list_flatten(table["words"]).dictionary_encode().combine_chunks()
        )
        frequencies = dict_encoded.indices.value_counts().field("counts").to_numpy()
        frequency_order = np.argsort(-frequencies, kind="stable")
        entries = dict_encoded.dictionary.take(frequency_order)
        ranks = np.minimum(np.argsort(frequency_order), (frequencies > 1).sum())
        entry_indices = pa.array(ranks, pa.int32()).take(dict_encoded.indices)
        entry_shards = (
            np.fromiter(map(xxh32_intdigest, np.asarray(entries)), np.int64) % shards
        )
        entries_by_shard = entries.take(np.argsort(entry_shards, kind="stable"))
        # Always send a request to shard 0 so that even a block with no words gets a response.
        requests = [
            {"shard": shard, **_compress_words(words.values)}
            for shard, words in enumerate(
                build_list_array(np.bincount(entry_shards, None, 1), entries_by_shard)
            )
            if len(words) or not shard
        ]
        return pa.record_batch(
            {
                "rows": build_list_array([len(table)], table["row"].combine_chunks()),
                "word_counts": [_compress_ints(pc.list_value_length(table["words"]))],
                "positions": [_compress_ints(entry_indices)],
                "shards": [_compress_ints(entry_shards)],
                "requests": [requests],
            }
        )

    def build_partition_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_batches = map(
            split_words, split_batches(batches, "text", _TEXT_BYTES_PER_BATCH)
        )
        yield from map(
            build_block,
            coalesce_batches(word_batches, lambda batch: batch.nbytes, _BLOCK_BYTES),
        )
        # Python workers are reused and would otherwise retain the memory of their largest block.
        pa.default_memory_pool().release_unused()

    schema = extend_schema(
        StructType().add("rows", ArrayType(texts_df.schema["row"].dataType)),
        "word_counts binary, positions binary, shards binary,"
        " requests array<struct<shard bigint, sizes binary, words binary>>",
    )
    # Materialize the blocks so their IDs stay stable across later task retries.
    blocks_df = texts_df.mapInArrow(build_partition_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    return spill(blocks_df)


def _build_word_table(
    requests: DataFrame, vocabulary: Vocabulary, shards: int
) -> DataFrame:
    """Return token ``ids`` and per-word token counts (``sizes``) per request, one task per shard."""

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_words, cached_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )
        for batch in split_batches(batches, "words", _REQUEST_BYTES_AT_ONCE):
            request_words = [
                _decompress_words(**request)
                for request in batch.select(["sizes", "words"]).to_pylist()
            ]
            dict_encoded = pa.concat_arrays(
                [cached_words, *request_words]
            ).dictionary_encode()
            new_ids = vocabulary.encode(dict_encoded.dictionary[len(cached_words) :])
            request_indices = build_list_array(
                [len(words) for words in request_words],
                dict_encoded.indices[len(cached_words) :],
            )
            cached_words, cached_ids = dict_encoded.dictionary, pa.concat_arrays(
                [cached_ids, *new_ids]
            )
            ids_by_request = [
                cached_ids.take(indices.values) for indices in request_indices
            ]
            yield pa.record_batch(
                {
                    "block": batch["block"],
                    "shard": batch["shard"],
                    "sizes": [
                        _compress_ints(ids.value_lengths()) for ids in ids_by_request
                    ],
                    "ids": [_compress_ints(ids.values) for ids in ids_by_request],
                }
            )

    sharded_df = requests.repartitionById(shards, F.col("shard").cast("int"))
    return sharded_df.mapInArrow(
        encode_shard, "block bigint, shard bigint, sizes binary, ids binary"
    )


def _emit_decode_requests(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct token ID, then one row with the batch serialized as Arrow IPC."""
    distinct_ids = pc.unique(rows["ids"].flatten())
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write(rows)
    yield pa.record_batch(
        {"id": distinct_ids, "rows": pa.nulls(len(distinct_ids), pa.binary())}
    )
    yield pa.record_batch(
        {"id": pa.nulls(1, distinct_ids.type), "rows": [sink.getvalue().to_pybytes()]}
    )


def _decode_rows(
    requests_df: DataFrame,
    vocabulary: Vocabulary,
    form: TokenIdFormat,
    encoded_schema: StructType,
) -> DataFrame:
    """Join the IDs from :func:`_emit_decode_requests` to the vocabulary and decode each row."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_to_piece = {}
        for batch in batches:
            id_to_piece.update(
                zip(batch["id"].to_pylist(), np.asarray(batch["piece"]), strict=True)
            )
            for serialized_rows in batch["rows"].drop_null():
                rows = pa.ipc.open_stream(serialized_rows.as_py()).read_next_batch()
                yield _flatten_encoded_rows(rows, form).append_column(
                    "text", _ids_to_texts(rows["ids"], id_to_piece)
                )

    # Broadcast the vocabulary so the join preserves partitioning and row order.
    pieces_df = F.broadcast(requests_df.sparkSession.createDataFrame(vocabulary.pieces))
    joined_df = requests_df.join(pieces_df, "id", "left")
    return joined_df.mapInArrow(
        decode_partition, extend_schema(encoded_schema, "text string")
    )


def _ids_to_texts(
    ids: pa.ListArray, id_to_piece: Mapping[int | None, bytes | None]
) -> pa.Array:
    dict_encoded = ids.flatten().dictionary_encode(null_encoding="encode")
    pieces = pa.array(
        [
            id_to_piece[token_id] or b""
            for token_id in dict_encoded.dictionary.to_pylist()
        ],
        pa.binary(),
    )
    joined = pc.binary_join(
        build_list_array(ids.value_lengths(), pieces.take(dict_encoded.indices)), b""
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _columns(rows: DataFrame, keep: Sequence[str], form: TokenIdFormat) -> StructType:
    return extend_schema(
        rows.select(*keep).schema, f"n_tokens bigint, ids {form.value}"
    )


def _flatten_encoded_rows(rows: pa.RecordBatch, form: TokenIdFormat) -> pa.RecordBatch:
    return (
        pa.RecordBatch.from_struct_array(rows["row"])
        .append_column("n_tokens", rows["ids"].value_lengths().cast(pa.int64()))
        .append_column("ids", form.of(rows["ids"]))
    )


def _compress_ints(values: np.ndarray | pa.Array) -> bytes:
    """Compress mostly small integers: one byte each, then values >= 255 as int32 byte planes."""
    values = np.asarray(values)
    overflow = values[values >= 255].astype("<i4").view(np.uint8).reshape(-1, 4)
    clipped = np.minimum(values, 255).astype(np.uint8)
    parts = [
        len(clipped).to_bytes(8, "little"),
        clipped.tobytes(),
        overflow.T.tobytes(),
    ]
    return zstandard.compress(b"".join(parts), level=1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    clipped, byte_planes = np.split(data[8:], data[:8].view("<i8"))
    values = clipped.astype(np.int32)
    values[clipped == 255] = (
        np.stack(byte_planes.reshape(4, -1), axis=1).view("<i4").ravel()
    )
    return values


def _compress_words(words: pa.Array) -> dict[str, bytes]:
    joined = pc.binary_join(build_list_array([len(words)], words), b"")[0].as_py()
    return {
        "sizes": _compress_ints(pc.binary_length(words)),
        "words": zstandard.compress(joined),
    }


def _decompress_words(sizes: bytes, words: bytes) -> pa.Array:
    return _build_binary_array(_decompress_ints(sizes), zstandard.decompress(words))


def _build_binary_array(sizes: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
