"""Detect and redact PII with regexes and a skip-chain conditional random field (CRF).

Regexes match PII with a fixed format. The CRF adds names, accounts and secrets, which can only be
identified from context. One mention with a cue is enough: message passing along the skip edges
propagates its label to every other mention in the document. Without a cue there is no label to
propagate, so documents are prefiltered and inference runs only on those that contain one.

Documents are tagged independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstrata.llm.batches import chunk_ranges
from popstrata.llm.crf import ConditionalRandomField
from popstrata.llm.pii_examples import Example, generate_synthetic_examples
from popstrata.llm.pii_patterns import Span, find_pattern_spans
from popstrata.llm.rows import text_or_empty
from popstrata.llm.skip_chain import extract_word_cues, build_word_graph

TAGGED_KINDS = ("person", "account", "secret")

_CHARS_PER_BATCH = 1 << 18
_PASSAGE_CHARACTERS = 400
# Secrets may contain punctuation, so extend to the last word character before a space or quote.
_SECRET_SUFFIX_PATTERN = re.compile(r"""(?:[^\s"'`,;&<>\w]{1,3}\w+)*""")
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def train_tagger(
    docs: DataFrame, sample_size: int = 2000, annotated: Sequence[Example] = ()
) -> ConditionalRandomField:
    """Train the CRF on ``sample_size`` synthetic examples plus any ``annotated`` real ones.

    Synthetic PII is inserted into passages from up to ``sample_size`` documents, sampled by hash,
    so that the model learns what non-PII text looks like in this corpus.
    """
    text = text_or_empty()
    content_hash = F.xxhash64(text)
    start = (
        F.pmod(content_hash, F.greatest(F.length(text) - _PASSAGE_CHARACTERS, F.lit(1)))
        + 1
    )
    sample = (
        docs.select(
            F.xxhash64("doc_id", content_hash),
            F.substring(text, start, _PASSAGE_CHARACTERS),
        )
        .toDF("draw", "passage")
        .orderBy("draw", "passage")
        .limit(sample_size)
    )
    passages = list(dict.fromkeys(row.passage for row in sample.collect()))
    return fit_tagger([*generate_synthetic_examples(passages, sample_size), *annotated])


def fit_tagger(examples: Sequence[Example]) -> ConditionalRandomField:
    """Fit the CRF on labelled examples. Every span's kind must be in ``TAGGED_KINDS``."""
    words = build_word_graph([example.text for example in examples])
    labels = np.zeros(len(words.owners), np.intp)
    for node, (text_idx, start) in enumerate(
        zip(words.owners, words.starts, strict=True)
    ):
        for span in examples[text_idx].spans:
            if span.start <= start < span.end:
                labels[node] = 1 + TAGGED_KINDS.index(span.kind)
    return ConditionalRandomField.fit(words.graph, labels, 1 + len(TAGGED_KINDS))


def find_personal_data(docs: DataFrame, tagger: ConditionalRandomField) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, each with ``kind``, ``start`` and ``end``.

    Offsets are in code points, and ``end`` is exclusive. Regex spans come first, then CRF spans,
    each ordered by kind and start. CRF spans never overlap regex spans.
    """

    @F.arrow_udf("array<struct<kind string, start bigint, end bigint>>")
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        spans_by_text = detect_spans(texts.to_pylist(), tagger)
        return pa.array(
            [[tuple(span) for span in spans] for spans in spans_by_text],
            pa.list_(_SPAN_TYPE),
        )

    return docs.select("doc_id", detect_spans_udf(text_or_empty()).alias("spans"))


def redact(docs: DataFrame, tagger: ConditionalRandomField) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null texts, texts without PII and all other
    columns are unchanged.
    """

    @F.arrow_udf("string")
    def redact_udf(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        spans_by_text = detect_spans([text or "" for text in texts], tagger)
        return pa.array(map(_mask_spans, texts, spans_by_text), pa.string())

    return docs.withColumn("text", redact_udf(F.col("text").cast("string")))


def detect_spans(
    texts: Sequence[str], tagger: ConditionalRandomField
) -> Iterator[list[Span]]:
    """Yield the PII spans of each text, in input order."""
    candidate_indices = _find_texts_with_cues(texts, tagger)
    crf_spans: dict[int, list[Span]] = {}
    for indices, batch in _batch_texts(texts, candidate_indices):
        crf_spans.update(zip(indices, _predict_spans(batch, tagger), strict=True))
    for i, text in enumerate(texts):
        regex_spans = find_pattern_spans(text)
        yield regex_spans + _subtract_matched_spans(
            regex_spans, crf_spans.get(i, []), len(text)
        )


def _batch_texts(
    texts: Sequence[str], indices: Sequence[int]
) -> Iterator[tuple[Sequence[int], list[str]]]:
    """Yield ``indices`` and their texts in batches sized by ``_CHARS_PER_BATCH``."""
    sizes = np.array([len(texts[i]) + 1 for i in indices], np.int64)
    for start, end in chunk_ranges(sizes, _CHARS_PER_BATCH):
        yield indices[start:end], [texts[i] for i in indices[start:end]]


def _find_texts_with_cues(
    texts: Sequence[str], tagger: ConditionalRandomField
) -> list[int]:
    """Return the indices of texts with a cue. The CRF would predict no entities in the rest."""
    candidate_indices = []
    for indices, batch in _batch_texts(texts, range(len(texts))):
        cues, text_ids = extract_word_cues(batch)
        candidate_indices += [
            indices[i] for i in np.unique(text_ids[tagger.may_start_label(cues)])
        ]
    return candidate_indices


def _predict_spans(
    texts: Sequence[str], tagger: ConditionalRandomField
) -> list[list[Span]]:
    """Predict each text's spans, merging adjacent words with the same entity label."""
    words = build_word_graph(texts)
    labels = tagger.best_labels(words.graph)
    spans_by_text: list[list[Span]] = [[] for _ in texts]
    for node in np.flatnonzero(labels):
        text_idx = words.owners[node]
        start = int(words.starts[node])
        end = int(words.ends[node])
        kind = TAGGED_KINDS[labels[node] - 1]
        spans = spans_by_text[text_idx]
        if spans and start < spans[-1].end:
            continue
        if kind == "secret":
            end = _SECRET_SUFFIX_PATTERN.match(texts[text_idx], end).end()
        if (
            words.follows_node[node]
            and labels[node - 1] == labels[node]
            and spans[-1].kind == kind
        ):
            start = spans.pop().start
        spans.append(Span(kind, start, end))
    return spans_by_text


def _subtract_matched_spans(
    regex_spans: Sequence[Span], crf_spans: Sequence[Span], length: int
) -> list[Span]:
    """Return the parts of ``crf_spans`` outside ``regex_spans``, ordered by kind and start."""
    covered = bytearray(length if crf_spans else 0)
    for _, start, end in regex_spans if crf_spans else ():
        covered[start:end] = b"\x01" * (end - start)
    return [
        Span(kind, start + gap.start(), start + gap.end())
        for kind, start, end in sorted(
            crf_spans, key=lambda span: TAGGED_KINDS.index(span.kind)
        )
        for gap in re.finditer(rb"\x00+", covered[start:end])
    ]


def _mask_spans(text: str | None, spans: Sequence[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
