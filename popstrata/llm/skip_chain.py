"""Build skip-chain conditional random field graphs from text (Sutton and McCallum, 2004).

Chain edges connect adjacent words. Skip edges connect each later mention of a word to its first
mention in the text, at any distance, so the edge count is linear instead of quadratic as it would
be for all pairs. Mentions are *repeated* if they have the same spelling, and *similar* if they
differ in case, accents or trailing digits.

A word that only appears in plain lowercase, and never after cue punctuation such as a colon, is not
an entity candidate. It gets no node, but still serves as context for its neighbours.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from popstrata.llm.batches import lengths_to_offsets
from popstrata.llm.crf import Graph

# Surrounds each text so that context windows never cross into another text.
_TEXT_PADDING = "\n_ _\n"
_UPPER = 1
_LOWER = 2
_DIGIT = 4
_JOINER = 8
_POINTER = 16
_IN_WORD = _UPPER | _LOWER | _DIGIT | _JOINER
# Punctuation that introduces a value.
_CUE_PUNCTUATION = ":=@"
# Length bucket boundaries for the word shape feature.
_LENGTH_STEPS = (2, 3, 6, 12, 18, 30)
_PREFIX_LENGTH = 4
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class WordGraph:
    """A graph with each node's text index and its code point offsets within that text."""

    graph: Graph
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    follows_node: np.ndarray


def extract_word_cues(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the cue features and text index of each node, without building the graph.

    The nodes are the same as in :func:`build_word_graph`.
    """
    tokens = _TokenizedTexts(texts)
    return _hash_features(tokens.cues()), tokens.owners


def build_word_graph(texts: Sequence[str]) -> WordGraph:
    """Build a single graph for all ``texts``, with no edges between different texts."""
    tokens = _TokenizedTexts(texts)
    nodes = tokens.nodes
    groups = tokens.groups
    start = tokens.start
    end = tokens.end
    case = tokens.case
    first_mentions = np.unique(groups, return_index=True)[1][groups]
    is_later_mention = first_mentions != np.arange(len(nodes))
    mention_role = np.where(is_later_mention, 2, np.bincount(groups)[groups] > 1)
    has_plain_mention = np.bincount(groups, ~tokens.is_notable[nodes])[groups] > 0
    shape = _combine_hashes(
        case, np.searchsorted(_LENGTH_STEPS, end - start, side="right")
    )
    cue_templates = tokens.cues()
    separator_after = tokens.gaps(nodes + 1)
    auxiliary_templates = [
        (case,),
        (shape,),
        (tokens.words[nodes],),
        (mention_role, has_plain_mention, case),
        (tokens.in_address[nodes], case),
        (tokens.pair,),
        (separator_after, case),
        (tokens.words[nodes + 1], separator_after),
    ]

    follows_node = (np.diff(nodes, prepend=0) == 1) & (start - np.roll(end, 1) == 1)
    follows_node &= tokens.codes[start - 1] != ord("\n")
    follows_space = tokens.codes[start - 1] == ord(" ")
    is_repeat = (shape == shape[first_mentions]) & (
        end - start == (end - start)[first_mentions]
    )

    def build_edges(sources: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return np.stack([sources[mask], np.flatnonzero(mask)])

    previous = np.arange(len(nodes)) - 1
    edges_by_type = [
        build_edges(previous, follows_node & follows_space),
        build_edges(previous, follows_node & ~follows_space),
        build_edges(first_mentions, is_later_mention & is_repeat),
        build_edges(first_mentions, is_later_mention & ~is_repeat),
    ]
    graph = Graph(
        _hash_features(cue_templates + auxiliary_templates),
        len(cue_templates),
        edges_by_type,
    )
    text_offsets = tokens.origins[tokens.owners]
    return WordGraph(
        graph, tokens.owners, start - text_offsets, end - text_offsets, follows_node
    )


class _TokenizedTexts:
    """A tokenized batch of texts: hashed ``words`` and the indices of those that are ``nodes``.

    ``groups``, ``owners``, ``start``, ``end``, ``case``, ``gap`` and ``pair`` are per-node arrays.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        joined = _TEXT_PADDING.join(["", *texts, ""])
        self.origins = lengths_to_offsets(
            [len(text) + len(_TEXT_PADDING) for text in texts]
        ) + len(_TEXT_PADDING)
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        char_classes, normalized = (
            table.take(self.codes) for table in _build_character_tables(self.codes)
        )

        # Separators and words alternate, starting and ending with a separator.
        self._bounds = np.flatnonzero(
            np.diff(char_classes & _IN_WORD != 0, prepend=True, append=True)
        )
        starts = self._bounds[1:-1:2]
        ends = self._bounds[2:-1:2]
        span_flags = np.bitwise_or.reduceat(char_classes, self._bounds[:-1])
        self._hashes = _RollingHash(normalized)
        self.words = self._hashes.between(starts, ends)
        word_flags = span_flags[1::2]
        follows_cue = span_flags[:-1:2] & _POINTER != 0
        word_counts = np.diff(np.searchsorted(starts, self.origins), prepend=0)
        text_indices = np.repeat(np.arange(-1, len(texts)), word_counts)

        next_chars = self.codes[ends]
        precedes_at_sign = next_chars == ord("@")
        self.in_address = precedes_at_sign | (
            np.roll(precedes_at_sign, -1) & (next_chars == ord("."))
        )
        self.is_notable = (
            (word_flags & (_UPPER | _DIGIT) != 0) | follows_cue | self.in_address
        )
        # Digits normalize to zero, so key numbers by position to avoid grouping them as mentions.
        is_number = word_flags & (_UPPER | _LOWER) == 0
        mention_keys = _combine_hashes(
            self.words, text_indices, np.where(is_number, starts, 0)
        )
        candidate_keys = pd.Index(
            pd.unique(mention_keys[self.is_notable & (word_flags != _JOINER)])
        )
        groups = candidate_keys.get_indexer(mention_keys)
        self.nodes = nodes = np.flatnonzero(groups >= 0)

        self.groups = groups[nodes]
        self.owners = text_indices[nodes]
        self.start, self.end = starts[nodes], ends[nodes]
        self.case, self.gap = _combine_hashes(
            word_flags[nodes], char_classes[self.start]
        ), self.gaps(nodes)
        self.pair = _combine_hashes(
            self.case, self.gap, word_flags[nodes - 1], char_classes[starts[nodes - 1]]
        )

    def gaps(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the hash of the separator before each word in ``word_indices``."""
        return self._hashes.between(
            self._bounds[::2][word_indices], self._bounds[1::2][word_indices]
        )

    def cues(self) -> list[tuple[np.ndarray, ...]]:
        """Return the components of each feature template that can support a node's label."""
        prefix = self._hashes.between(
            self.start, np.minimum(self.start + _PREFIX_LENGTH, self.end)
        )
        prev_word = self.words[self.nodes - 1]
        second_prev_word = self.words[self.nodes - 2]
        return [
            (prefix, self.end - self.start),
            (prev_word, self.gap),
            (prev_word, self.gap, self.case),
            (second_prev_word, prev_word),
            (second_prev_word, self.gaps(self.nodes - 1), self.pair),
        ]


class _RollingHash:
    """Polynomial hashes of arbitrary slices of a sequence, computed from prefix sums."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_HASH_BASE, len(values)), out=self._sums[1:])
        self._inverses = _powers(pow(_HASH_BASE, -1, 1 << 64), len(values))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _hash_features(templates: Sequence[tuple[np.ndarray, ...]]) -> np.ndarray:
    return np.stack(
        [
            _combine_hashes(*parts, template_id)
            for template_id, parts in enumerate(templates)
        ]
    )


def _combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine the inputs element-wise into 64-bit hash keys."""
    key = first.astype(np.uint64)
    for other in others:
        key *= _HASH_MULTIPLIER
        key = (key ^ (key >> np.uint64(29))) * _HASH_MULTIPLIER + np.asarray(
            other
        ).astype(np.uint64)
    return key


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of the class and the lowercase, unaccented form of ``code_points``."""
    unique_codes = np.flatnonzero(np.bincount(code_points)).tolist()
    char_classes = np.zeros(unique_codes[-1] + 1, np.uint8)
    normalized = np.zeros(unique_codes[-1] + 1, np.uint32)
    for code in unique_codes:
        character = chr(code)
        if character.isdigit():
            char_classes[code] = _DIGIT
            continue
        normalized[code] = ord(unicodedata.normalize("NFD", character.lower())[0]) + 1
        if character.isalpha():
            char_classes[code] = _UPPER if character.isupper() else _LOWER
        elif character == "_" or unicodedata.category(character).startswith("M"):
            char_classes[code] = _JOINER
        elif character in _CUE_PUNCTUATION:
            char_classes[code] = _POINTER
    return char_classes, normalized
