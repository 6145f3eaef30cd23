"""What a task needs to know of a byte-level BPE tokenizer to apply it word by word."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# The bytes that a byte-level vocabulary writes as themselves. The others get the code points from
# 256 on, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# How a byte-level tokenizer cuts a text before it merges bytes.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The first bytes of the white space characters beyond ASCII.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SPACE = 1
_LETTER = 2
_PUNCTUATION = 4
_STARTS_VISIBLE = 8
_ENDS_VISIBLE = 16
_MAX_PLAIN_WORD_LENGTH = 200
_WORDS_PER_BATCH = 20_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``, its ``pieces`` by id, and its ``added`` tokens."""

    definition: str
    pieces: pa.Table
    added: tuple[str, ...]
    merges_in_id_order: bool

    @staticmethod
    def read(path: str) -> Vocabulary:
        """Read a file of the tokenizers library. Its truncation and padding are not used."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _supports_per_word_encoding(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = tokenizer["model"]["vocab"]
        added = {token["id"]: token["content"] for token in tokenizer["added_tokens"]}
        as_bytes = dict(
            enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), start=256)
        )
        pieces = {
            n: token.translate(as_bytes).encode("latin-1") for token, n in ids.items()
        }
        pieces |= {n: content.encode() for n, content in added.items()}
        merged = [ids.get("".join(pair)) for pair in tokenizer["model"]["merges"]]
        return Vocabulary(
            json.dumps({**tokenizer, "truncation": None, "padding": None}),
            pa.table(
                {"id": pa.array(pieces, pa.int32()), "piece": list(pieces.values())}
            ),
            tuple(added.values()),
            merged
            == [n for n in sorted(pieces) if len(pieces[n]) > 1 and n not in added],
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Cut texts into words, at places that no token spans in any version of Unicode.

        Those are where white space follows a visible character, before the last white space ahead
        of one, and where punctuation follows a letter.
        """
        texts = texts.to_pylist()
        data = b"".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        kinds = np.frombuffer(
            b"\0" + data.translate(self._byte_kinds) + b"\0\0", np.uint8
        )
        before = kinds[:-2]
        at = kinds[1:-1]
        after = kinds[2:].copy()
        after[bounds - 1] = 0
        is_start = (at & _SPACE != 0) & (
            before & _ENDS_VISIBLE | after & _STARTS_VISIBLE != 0
        )
        is_start |= (at & _PUNCTUATION != 0) & (before & _LETTER != 0)
        is_start[bounds] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, bounds).astype(np.int32), words
        )

    def encode(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of ``words``, some at a time.

        Short words without an added token go to tiktoken, which is three times as fast.
        """
        for start in range(0, len(words), _WORDS_PER_BATCH):
            some = words[start : start + _WORDS_PER_BATCH].cast(pa.string())
            is_plain = np.asarray(pc.binary_length(some)) <= _MAX_PLAIN_WORD_LENGTH
            is_plain &= self.merges_in_id_order
            for token in self.added:
                is_plain &= ~np.asarray(pc.match_substring(some, token))
            ways = [self._encode_anything, self._by_rank.encode_ordinary]
            chosen = zip(is_plain.tolist(), np.asarray(some), strict=True)
            yield pa.array(
                [ways[way](word) for way, word in chosen], pa.list_(pa.int32())
            )

    def _encode_anything(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        ids, pieces = (column.to_numpy().tolist() for column in self.pieces.columns)
        ranks = dict(zip(pieces, ids, strict=True))
        return tiktoken.Encoding(
            "bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _byte_kinds(self) -> bytes:
        punctuation = "".join(set(string.punctuation).difference(*self.added)).encode()
        alphanumeric = (string.ascii_letters + string.digits).encode()
        leads = bytes(set(range(0xC2, 0xF5)).difference(_UNICODE_SPACE_LEAD_BYTES))
        members = {
            _SPACE: string.whitespace.encode(),
            _LETTER: string.ascii_letters.encode(),
            _PUNCTUATION: punctuation,
            _STARTS_VISIBLE: alphanumeric + punctuation + leads,
            _ENDS_VISIBLE: alphanumeric + string.punctuation.encode(),
        }
        return bytes(
            sum(kind for kind in members if byte in members[kind])
            for byte in range(256)
        )


def _supports_per_word_encoding(tokenizer: dict) -> bool:
    def stays_in_one_word(token: dict) -> bool:
        text = token["content"]
        looks_around = any(
            token[option] for option in ("lstrip", "rstrip", "single_word")
        )
        return (
            not looks_around
            and text[0] in string.punctuation
            and text.split() == [text]
        )

    splitter = tokenizer["pre_tokenizer"] or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not tokenizer["normalizer"]
        and all(map(stays_in_one_word, tokenizer["added_tokens"]))
    )
