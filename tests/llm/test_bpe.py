"""Encoding and decoding give exactly what the tokenizers library gives for whole texts."""

from __future__ import annotations

import json
from hashlib import sha256
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from tokenizers import Tokenizer

from popstrata.llm import bpe
from popstrata.llm.jobs import token_round_trip
from popstrata.llm.tables import default_tokenizer_path
from tests.building import frame, inject_task_failure, settings
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, write_documents

FRAGMENTS = [
    *"ab1'sT.,-_<|>\"",
    *" \t\n\r\x0b\x1c\x85\u00a0\u2003\u2028\u3000\u180e\u200b\ufeff",
    *["  ", "'ll", "'re", " 's", "<|endoftext|>", "<|endof"],
    *["é", "e\u0301", "ß", "中", "😀", "²", "٣"],
    # Letters that only recent versions of Unicode have.
    *["\U0001e4d0", "\U00011f04", "\u0870"],
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_encode(tokenizer, rows):
    return [
        (doc_id, len(ids := encode_text(tokenizer, text)), ids) for doc_id, text in rows
    ]


def test_any_mix_of_awkward_fragments_is_encoded_alike(spark, tokenizer):
    random = Random(1)
    rows = [(n, "".join(random.choices(FRAGMENTS, k=n % 25))) for n in range(3_000)]
    small_steps = patch.multiple(
        bpe, _BLOCK_BYTES=9_000, _WORDS_PER_BATCH=50, _REQUEST_BYTES_AT_ONCE=2_000
    )
    with small_steps, settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        encoded = bpe.encode(
            inject_task_failure(make_documents(spark, rows)), default_tokenizer_path()
        )
        assert_same_rows(encoded, reference_encode(tokenizer, rows))


def test_every_code_point_is_encoded_alike(spark, tokenizer):
    codes = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x2EB00, 0x2EF00),
        0x10FFFF,
    ]
    rows = [
        (n, "".join(f" a{chr(code)}. {chr(code)}'s" for code in codes[n::8]))
        for n in range(8)
    ]
    encoded = bpe.encode(make_documents(spark, rows), default_tokenizer_path())
    assert_same_rows(encoded, reference_encode(tokenizer, rows))


def test_any_ids_are_decoded_alike(spark, tokenizer):
    random = Random(2)
    pool = [*range(90, 260), 50_256, 50_257, *random.sample(range(50_000), 99)]
    rows = [(n, random.choices(pool, k=n % 30)) for n in range(400)]
    expected = [
        (n, tokenizer.decode(ids, skip_special_tokens=False)) for n, ids in rows
    ]
    encoded = frame(
        spark, [*rows, (None, None), (0, [None, 64])], "doc_id int, ids array<int>"
    )
    with patch.object(bpe, "_IDS_PER_BATCH", 100):
        decoded = bpe.decode(encoded, default_tokenizer_path())
    assert_same_rows(decoded, [*expected, (None, ""), (0, "a")])


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None), (2, "")]], ids=["odd", "wordless"]
)
def test_the_report_shows_an_exact_round_trip(spark, tmp_path, tokenizer, rows):
    def report(doc_id, text):
        ids = encode_text(tokenizer, text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    found = token_round_trip(spark, write_documents(spark, tmp_path, rows))
    assert_same_rows(found, [report(doc_id, text or "") for doc_id, text in rows])


def test_a_tokenizer_that_rewrites_its_input_is_refused(spark, tmp_path):
    definition = json.loads(Path(default_tokenizer_path()).read_text(encoding="utf-8"))
    path = tmp_path / "lower.json"
    path.write_text(json.dumps({**definition, "normalizer": {"type": "Lowercase"}}))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents(spark, []), str(path))
