"""Filter documents by their perplexity under a Kneser-Ney model trained on trusted text.

Byte-level perplexity varies by language, so each language has its own threshold. Thresholds are
calibrated on held-out trusted documents, because perplexity on training data is biased low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popstrata.llm.kneser_ney import UNIFORM_PROBABILITY, KneserNey
from popstrata.llm.ngrams import count_ngrams, sum_weights
from popstrata.llm.rows import text_hash, drop_rejected
from popstrata.operators.lookup import lookup_join
from popstrata.workspace import measure, spill

# One fold of the trusted texts is held out from training to calibrate the thresholds.
_NUM_FOLDS = 5
# Quantiles are computed from a log-perplexity histogram whose bins are 0.1% wide.
_BINS_PER_NAT = 1000
# This byte never occurs in valid UTF-8.
_UNKNOWN_BYTE = b"\xfe"


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    order: int = 5,
    quantile: float = 0.9,
    tolerance: float = 3.0,
    min_trusted: int = 20,
) -> DataFrame:
    """Score each document by per-byte perplexity and flag whether it passes the quality filter.

    Returns ``doc_id``, ``text_hash``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` per row.

    ``trusted_ids`` lists the ``doc_id`` of known good documents. A document is kept if its
    perplexity is at most ``tolerance`` times its language's baseline: the ``quantile`` over that
    language's held-out trusted documents, shrunk toward the quantile pooled over all languages.
    The pooled value has the weight of ``min_trusted`` documents, so a language's own quantile
    dominates above that count, and a language with none uses the pooled value. A null ``lang`` is
    treated as a separate language.

    Texts without words have null perplexity and are rejected. If no trusted text is held out, the
    baseline falls back to the perplexity of a uniform distribution. With no trusted text at all,
    every text with words therefore gets the same score and is kept.
    """
    trusted_ids = measure(
        trusted_ids.select("doc_id", F.lit(True).alias("is_trusted"))
        .dropna()
        .distinct()
    )
    rows = docs.select("doc_id", text_hash(), "lang", "text")
    # Assign folds by text hash so that duplicates of held-out documents cannot leak into training.
    is_held_out = F.pmod("text_hash", F.lit(_NUM_FOLDS)) == 0
    train_docs = lookup_join(rows.filter(~is_held_out), trusted_ids, ["doc_id"], "semi")
    model = KneserNey(count_ngrams(train_docs, single_spaced, order), order)

    scores = sum_weights(
        rows, model.log_weights(), stutter_masked, order, rows.columns[:-1]
    )
    has_words = F.col("length") > 1
    scores = spill(
        lookup_join(scores, trusted_ids, ["doc_id"]).select(
            *rows.columns[:-1],
            F.when(has_words, F.exp(-F.col("total") / F.col("length"))).alias(
                "perplexity"
            ),
            (F.col("is_trusted").isNotNull() & is_held_out).alias("is_yardstick"),
        )
    )
    baselines = _baseline_perplexities(scores, quantile, min_trusted)
    thresholds = baselines.select(
        "lang", (F.col("typical") * tolerance).alias("threshold")
    )
    is_kept = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))
    return (
        lookup_join(scores, thresholds, ["lang"])
        .drop("is_yardstick")
        .withColumn("kept", is_kept)
    )


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, **kwargs: float
) -> DataFrame:
    """Return the rows that pass :func:`score_quality`, preserving all columns and duplicates."""
    return drop_rejected(
        docs, score_quality(docs, trusted_ids, **kwargs).filter("not kept"), ["lang"]
    )


def single_spaced(text: bytes) -> bytes:
    """Trim ``text`` and collapse each run of whitespace to a single space."""
    return b" ".join(text.split())


def stutter_masked(text: bytes) -> bytes:
    """Like :func:`single_spaced`, but mask a word as unknown if it equals the previous two.

    An n-gram model's context is too short to detect such repetition, so a common word repeated
    many times would otherwise score as well as prose.
    """
    words = text.split()
    trigrams = zip(words[2:], words[1:], words, strict=False)
    masked_tail = [
        _UNKNOWN_BYTE if word == prev == prev2 else word
        for word, prev, prev2 in trigrams
    ]
    return b" ".join(words[:2] + masked_tail)


def _baseline_perplexities(
    scores: DataFrame, quantile: float, min_trusted: int
) -> DataFrame:
    """Return the baseline perplexity (``typical``) that sets the threshold for each ``lang``."""
    bin_index = F.when(
        F.col("is_yardstick"), F.ceil(F.log("perplexity") * _BINS_PER_NAT)
    )
    histogram = spill(
        scores.filter(F.col("perplexity").isNotNull())
        .groupBy("lang", bin_index.alias("bin"))
        .agg(F.count_if("is_yardstick").alias("yardsticks"))
    )
    pooled = F.lit(_quantile_bins(histogram, quantile).first()["bin"])
    pooled = F.coalesce(pooled, -F.log(F.lit(UNIFORM_PROBABILITY)) * _BINS_PER_NAT)
    weight = F.try_divide("yardsticks", F.col("yardsticks") + min_trusted)
    shrunk = pooled + F.zeroifnull(weight * (F.col("bin") - pooled))
    baseline = F.exp(shrunk / _BINS_PER_NAT).alias("typical")
    return _quantile_bins(histogram, quantile, "lang").select("lang", baseline)


def _quantile_bins(histogram: DataFrame, quantile: float, *keys: str) -> DataFrame:
    """Return each group's held-out count (``yardsticks``) and its quantile's ``bin``, if any."""
    window = Window.partitionBy(*keys)
    count = F.sum("yardsticks")
    reaches_quantile = count.over(window.orderBy("bin")) >= quantile * count.over(
        window
    )
    return (
        histogram.groupBy(*keys, "bin")
        .agg(count.alias("yardsticks"))
        .withColumn("reaching", F.when(reaches_quantile, F.col("bin")))
        .groupBy(*keys)
        .agg(count.alias("yardsticks"), F.min("reaching").alias("bin"))
    )
