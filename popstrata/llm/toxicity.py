"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for ordinary text.

Both model the bytes of each word, so an insult is recognized by its stem regardless of suffix. A
text is scored by the difference between its two per-byte log-likelihoods.

Independently estimated models would differ mostly by sampling noise in their rare words and
language mix. The models therefore share all backoff counts, and each class's count of a
highest-order n-gram is shrunk toward the pooled count. The stronger the evidence that the n-gram
indicates toxicity, the less shrinkage is applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popstrata.llm.kneser_ney import (
    KneserNey,
    to_additive_terms,
    context_sum,
    interpolation_weights,
    sum_terms_by_gram,
    with_context,
)
from popstrata.llm.ngrams import BOUNDARY, broadcast_capacity, count_ngrams, sum_weights
from popstrata.llm.rows import ROW_KEY, filter_and_deduplicate, text_hash, text_or_empty
from popstrata.llm.simhash import shingle_hashes
from popstrata.operators.lookup import lookup_join
from popstrata.workspace import spill

_CLASSES = ("ordinary", "toxic")
_SEPARATOR_PATTERN = regex.compile(r"[^\p{L}\p{M}\p{N}]+")
_ASCII = bytes(range(128))
_ASCII_SEPARATORS = bytes(byte for byte in _ASCII if not chr(byte).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
_SHINGLE_WORDS = 5
_NEAR_DUPLICATE_THRESHOLD = 0.8
# Bottom-k sketch size: texts with a similarity of 0.8 share one of these hashes 99% of the time.
_SKETCH_SIZE = 3
# A boilerplate line can supply all the smallest hashes, so texts are also matched on eight LSH
# bands. Each band combines four hashes: the first at or after each of its points below.
_BAND_POINTS = (np.arange(-16, 16, dtype=np.int64) << 59).reshape(4, 8)
# Per-byte log-ratios are calibrated on a scale that is linear up to this value, then logarithmic.
_LOG_RATIO_SCALE = 0.001
_NEWTON_STEPS = 50
# Prior intercept and slope, reflecting that most text is not toxic.
_PRIOR_COEFFICIENTS = (-1.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram ``weights`` that sum to the log-ratio, and its logistic calibration coefficients."""

    weights: DataFrame
    order: int
    intercept: float = 0.0
    slope: float = 0.0

    def score(
        self, docs: DataFrame, keep_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``keep_columns``, ``log_ratio`` and a ``score`` between 0 and 1 for each row.

        ``log_ratio`` is the toxic minus the ordinary log-likelihood per byte. It depends only on
        the text; an empty text is scored like one with no evidence for either class.
        """
        # High-order n-grams have a flat distribution, so a text has hundreds outside the hot set.
        max_hot_grams = broadcast_capacity(docs.sparkSession)
        sums = sum_weights(
            docs, self.weights, words, self.order, keep_columns, max_hot_grams
        )
        log_ratio = F.col("total") / F.col("length")
        log_odds = self.intercept + self.slope * _compress_log_ratio(log_ratio)
        score = 1 / (1 + F.exp(-log_odds))
        return sums.select(
            *keep_columns, log_ratio.alias("log_ratio"), score.alias("score")
        )


def train_toxicity(
    examples: DataFrame,
    *,
    order: int = 7,
    min_ratio: float = 2.0,
    min_evidence: float = 10.83,
) -> ToxicityModel:
    """Train a model on all ``examples`` (``doc_id``, ``text``, ``toxic``) labelled 0 or 1.

    An n-gram indicates toxicity if it is more than ``min_ratio`` times as frequent in toxic text.
    Its class counts are weighted by the probability of that, and outweigh the pooled count once
    the G statistic exceeds ``min_evidence``; the default is the 0.1% significance level. Exact and
    near duplicates are counted once, as is each word within a text, to limit the influence of any
    single text. If either class has no examples, there are no indicators and all texts get the
    same score.
    """
    labelled = examples.select("doc_id", "text", F.col("toxic").cast("int"))
    labelled = labelled.filter(F.col("toxic").isin(0, 1))
    deduplicated = spill(_drop_near_duplicate_examples(labelled), compression="zstd")

    def count_class_ngrams(label: int) -> DataFrame:
        counts = count_ngrams(
            deduplicated.filter(F.col("toxic") == label), distinct_words, order
        )
        return counts.withColumnRenamed("count", _CLASSES[label])

    counts = spill(
        count_class_ngrams(0)
        .join(count_class_ngrams(1), "gram", "full")
        .fillna(0)
        .withColumn("count", F.col("ordinary") + F.col("toxic"))
    )
    weights = spill(log_ratio_weights(counts, order, min_ratio, min_evidence))
    log_ratios = ToxicityModel(weights, order).score(deduplicated, ["toxic"])
    return ToxicityModel(weights, order, *_fit_logistic_calibration(log_ratios))


def words(text: bytes) -> bytes:
    """Return the lowercased words of ``text``, joined by the segment boundary marker."""
    return BOUNDARY.join(_tokenize(text))


def distinct_words(text: bytes) -> bytes:
    """Like :func:`words`, but with duplicate words removed."""
    return BOUNDARY.join(dict.fromkeys(_tokenize(text)))


def log_ratio_weights(
    counts: DataFrame, order: int, min_ratio: float, min_evidence: float
) -> DataFrame:
    """Compute n-gram weights that sum to a text's toxic minus ordinary log-likelihood.

    ``counts`` has ``gram``, ``ordinary``, ``toxic`` and their sum ``count``. Each class's model
    interpolates between its own n-gram count and its share of the pooled count, and likewise for
    discounts. If either class has no text, there is nothing to compare and all weights are zero.
    """
    totals = counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _CLASSES)
    ).first()
    if not all(totals):
        return counts.select(
            "gram", F.lit(0.0).alias("weight"), F.col("count").alias("uses")
        )
    pooled_model = KneserNey(counts.select("gram", "count"), order)
    grams = with_context(
        counts.withColumn(
            "sign", _toxic_indicator_probability(*totals, min_ratio, min_evidence)
        )
    )
    indicator_prob = F.col("sign")
    pooled_count = F.col("count")

    def sum_neutral_counts(count: Column) -> Column:
        return context_sum((1 - indicator_prob) * count)

    def shrink_toward_pooled(class_value: Column, pooled_value: Column) -> Column:
        return (
            indicator_prob * (class_value + F.col("unmet"))
            + (1 - indicator_prob) * F.col("part") * pooled_value
        )

    for name in _CLASSES:
        class_count = F.col(name)
        prior = totals[name] / sum(totals)
        class_share = (sum_neutral_counts(class_count) + prior) / (
            sum_neutral_counts(pooled_count) + 1
        )
        # For a context unseen in this class, a fully discounted pseudocount forces a backoff.
        pseudocount = F.when(context_sum(class_count) == 0, prior).otherwise(0.0)
        grams = grams.withColumns({"part": class_share, "unmet": pseudocount})
        discount = shrink_toward_pooled(
            pooled_model.discount(class_count, order),
            pooled_model.discount(pooled_count, order),
        )
        discounted_prob, backoff = interpolation_weights(
            shrink_toward_pooled(class_count, pooled_count), discount
        )
        grams = grams.withColumns(
            {f"{name}_own": discounted_prob, f"{name}_backoff": backoff}
        )

    def log_gain(name: str) -> Column:
        return F.log1p(
            F.col(f"{name}_own") / (F.col(f"{name}_backoff") * F.col("lower"))
        )

    grams = pooled_model.with_lower(grams, order).withColumnRenamed("count", "uses")
    backoff_ratio = F.col("toxic_backoff") / F.col("ordinary_backoff")
    log_gain_ratio = log_gain("toxic") - log_gain("ordinary")
    return sum_terms_by_gram(
        to_additive_terms(grams, log_gain_ratio, F.log(backoff_ratio))
    )


def _tokenize(text: bytes) -> list[bytes]:
    """Split ``text`` into lowercased runs of Unicode letters, marks and numbers.

    A byte translation table handles ASCII separators. The much slower regex substitution is only
    needed for texts with non-ASCII separators.
    """
    text = text.decode(errors="replace").lower().encode()
    if _SEPARATOR_PATTERN.search(text.translate(None, _ASCII).decode()):
        text = _SEPARATOR_PATTERN.sub(" ", text.decode()).encode()
    return text.translate(_SEPARATORS_TO_SPACES).split()


def _toxic_indicator_probability(
    ordinary_total: int, toxic_total: int, min_ratio: float, min_evidence: float
) -> Column:
    """Return the probability that an n-gram is over ``min_ratio`` times as frequent in toxic text.

    Half the G statistic is a log-likelihood ratio. It counts as positive evidence above
    ``min_ratio`` and negative evidence below it. The probability is 0.5 at ``min_evidence``.
    """
    toxic_share = min_ratio * toxic_total / (min_ratio * toxic_total + ordinary_total)

    def g_term(name: str, expected_share: float) -> Column:
        observed = F.col(name)
        return F.when(
            observed > 0, observed * F.log(observed / (F.col("count") * expected_share))
        ).otherwise(0.0)

    g_statistic = 2 * (
        g_term("toxic", toxic_share) + g_term("ordinary", 1 - toxic_share)
    )
    direction = F.signum(F.col("toxic") - F.col("count") * toxic_share)
    return 1 / (1 + F.exp((min_evidence - direction * g_statistic) / 2))


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples with a shingle Jaccard similarity of at least 0.8 to an earlier example.

    Examples are bucketed by each hash in their sketch and compared with the first in each bucket.
    Only examples with the same label are compared, since two texts may differ by just an insult.
    """

    @F.arrow_udf("array<long>")
    def compute_sketch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_minhash_sketch(_shingles(text.as_py())) for text in texts],
            pa.list_(pa.int64()),
        )

    @F.arrow_udf("double")
    def compute_similarity(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        cached_shingles = lru_cache(8)(_shingles)
        pairs = zip(left_texts, right_texts, strict=True)
        similarities = [
            _jaccard(cached_shingles(left.as_py()), cached_shingles(right.as_py()))
            for left, right in pairs
        ]
        return pa.array(similarities, pa.float64())

    text = text_or_empty().cast("binary").alias("text")
    texts = examples.select("doc_id", text_hash(), "toxic", text)
    sketches = spill(
        texts.select(*ROW_KEY, "toxic", compute_sketch("text").alias("sketch"))
    )
    row_key = F.struct(*ROW_KEY)
    sketch_hashes = sketches.withColumn("mark", F.explode("sketch"))
    shared_buckets = (
        sketch_hashes.groupBy("toxic", "mark")
        .agg(F.min(row_key).alias("first"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    collisions = lookup_join(
        sketch_hashes, shared_buckets, ["toxic", "mark"], "inner"
    ).filter(row_key != F.col("first"))
    candidate_pairs = spill(collisions.select(*ROW_KEY, "first").distinct())
    originals = texts.select(row_key.alias("first"), F.col("text").alias("original"))
    originals = lookup_join(
        originals, candidate_pairs.select("first").distinct(), ["first"], "semi"
    )
    candidates = lookup_join(texts, candidate_pairs, ROW_KEY, "inner")
    duplicates = (
        lookup_join(candidates, originals.dropDuplicates(["first"]), ["first"], "inner")
        .filter(compute_similarity("text", "original") >= _NEAR_DUPLICATE_THRESHOLD)
        .select(*ROW_KEY, F.lit(False).alias("kept"))
        .distinct()
    )
    return filter_and_deduplicate(
        examples, lookup_join(sketches, duplicates, ROW_KEY).fillna(True, "kept")
    )


def _shingles(text: bytes) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of ``text``."""
    return np.unique(shingle_hashes(text, _SHINGLE_WORDS).view(np.int64))


def _minhash_sketch(shingles: np.ndarray) -> np.ndarray:
    """Return bucket keys for near-duplicate search: the smallest hashes and each band's sum."""
    if not len(shingles):
        return shingles
    bands = shingles.take(np.searchsorted(shingles, _BAND_POINTS), mode="wrap").sum(0)
    return np.union1d(shingles[:_SKETCH_SIZE], bands)


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def _compress_log_ratio(log_ratio: Column) -> Column:
    return F.asinh(log_ratio / _LOG_RATIO_SCALE)


def _fit_logistic_calibration(log_ratios: DataFrame) -> tuple[float, float]:
    """Fit the intercept and slope of the ``toxic`` log-odds on a histogram of ``log_ratios``."""
    bins = (
        log_ratios.groupBy(F.round(_compress_log_ratio(F.col("log_ratio")), 2), "toxic")
        .count()
        .toArrow()
    )
    values, labels, counts = (column.to_numpy() for column in bins.columns)
    features = np.stack([np.ones_like(values), values])
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    # A unit L2 penalty keeps the coefficients finite when the classes are perfectly separable.
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(coefficients @ features / 2)
        gradient = features @ (counts * (labels - probs)) - (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (features * (counts * probs * (1 - probs))) @ features.T + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
