"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) over n-gram DataFrames.

    P(byte | context) = (count - discount) / total + backoff * P(byte | shorter context)

Highest-order n-grams use raw counts. Lower orders use continuation counts: the number of distinct
preceding bytes. Unigrams back off to the uniform distribution. A context has at most 256
continuations and an n-gram at most 256 one-byte extensions, so no window or join here is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popstrata.llm.ngrams import BOUNDARY, EMPTY_GRAM, gram_context, gram_suffix
from popstrata.workspace import spill

UNIFORM_PROBABILITY = 1 / 256
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_BOUNDARY_GRAM = 256 + BOUNDARY[0]


class KneserNey:
    """A byte n-gram model of the given ``order``, fitted to ``counts`` (``gram``, ``count``)."""

    def __init__(self, counts: DataFrame, order: int) -> None:
        self.order = order
        counts, count = spill(_count_all_orders(counts, order)), F.col("count")
        freq_aggs = [F.count_if(count == n) for n in (1, 2, 3, 4)]
        histograms = {
            n: freqs for n, *freqs in counts.groupBy("n").agg(*freq_aggs).collect()
        }
        self._discounts = [
            [0.0, *discounts(histograms.get(n, [0] * 4))] for n in range(order + 1)
        ]
        discounted, backoff = interpolation_weights(
            count, self.discount(count, F.col("n"))
        )
        self._grams = spill(
            with_context(counts).withColumns({"own": discounted, "backoff": backoff})
        )

    def discount(self, count: Column, n: Column | int) -> Column:
        """Return the discount to subtract from the ``count`` of an n-gram of order ``n``."""
        return F.lit(self._discounts)[n][F.least(count, F.lit(3))]

    def with_lower(self, grams: DataFrame, n: int) -> DataFrame:
        """Add ``lower``, the next-lower-order probability, to observed n-grams of order ``n``."""
        if n == 1:
            return grams.withColumn("lower", F.lit(UNIFORM_PROBABILITY))
        lower_order = (
            self.level(n - 1).select("gram", "probability").toDF("suffix", "lower")
        )
        suffix = gram_suffix(F.col("gram"), F.lit(n - 1))
        return (
            grams.withColumn("suffix", suffix)
            .join(lower_order, "suffix")
            .drop("suffix")
        )

    def level(self, n: int) -> DataFrame:
        """Return the n-grams of order ``n`` with ``lower``, ``backoff`` and ``probability``."""
        probability = F.col("own") + F.col("backoff") * F.col("lower")
        grams = self._grams.filter(F.col("n") == n)
        return self.with_lower(grams, n).withColumn("probability", probability)

    def log_weights(self) -> DataFrame:
        """Return weights that, summed over a text's n-grams, give its log-likelihood."""
        all_orders = reduce(DataFrame.union, map(self.level, range(1, self.order + 1)))
        gain = F.col("probability") / (F.col("backoff") * F.col("lower"))
        uniform = all_orders.sparkSession.range(1).select(
            F.lit(EMPTY_GRAM), F.log(F.lit(UNIFORM_PROBABILITY)), F.lit(1)
        )
        return sum_terms_by_gram(
            to_additive_terms(all_orders, F.log(gain), F.log("backoff")).union(uniform)
        )


def discounts(count_freqs: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    if all(count_freqs):
        scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        estimates = [
            n - (n + 1) * scale * count_freqs[n] / count_freqs[n - 1] for n in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return tuple(estimates)
    return _FALLBACK_DISCOUNTS


def with_context(grams: DataFrame) -> DataFrame:
    """Add each n-gram's ``context`` and that context's number of ``continuations``."""
    grams = grams.withColumn("context", gram_context(F.col("gram")))
    return grams.withColumn("continuations", context_sum(F.lit(1)))


def context_sum(value: Column) -> Column:
    """Sum ``value`` over a window partitioned by ``context``."""
    return F.sum(value).over(Window.partitionBy("context"))


def interpolation_weights(count: Column, discount: Column) -> tuple[Column, Column]:
    """Return an n-gram's discounted probability and its context's backoff weight.

    A context with no counts has a backoff weight of 1.
    """
    total = context_sum(count)
    discounted = F.try_divide(count - discount, total)
    backoff = F.try_divide(context_sum(discount), total)
    return F.zeroifnull(discounted), F.coalesce(backoff, F.lit(1.0))


def to_additive_terms(
    grams: DataFrame, log_gain: Column, log_backoff: Column
) -> DataFrame:
    """Express the backoff model as additive terms (``gram``, ``weight``, ``uses``).

    Each known context contributes its log backoff weight, and each known n-gram its log gain over
    backing off. Unseen n-grams contribute nothing, so a plain inner join can score a text. A
    context's backoff term is assigned to the n-gram ending one byte earlier, which is that context.
    For the start of a segment, it is assigned to the segment's closing boundary.
    """
    context = F.col("context")
    backoff_gram = F.when(context % 256 == BOUNDARY[0], _BOUNDARY_GRAM).otherwise(
        context
    )
    terms = grams.select(
        "gram",
        log_gain.alias("gain"),
        backoff_gram.alias("charged"),
        (log_backoff / F.col("continuations")).alias("charge"),
        "uses",
    )
    stacked = F.stack(F.lit(2), "gram", "gain", "charged", "charge").alias(
        "gram", "weight"
    )
    return terms.select(stacked, "uses")


def sum_terms_by_gram(terms: DataFrame) -> DataFrame:
    """Aggregate ``terms`` to one row per ``gram``, summing ``weight`` and ``uses``."""
    return terms.groupBy("gram").agg(
        F.sum("weight").alias("weight"), F.sum("uses").alias("uses")
    )


def _count_all_orders(counts: DataFrame, order: int) -> DataFrame:
    """Return ``n``, ``gram``, Kneser-Ney ``count`` and raw count (``uses``) for every order."""
    n, full_gram = F.col("n"), F.col("gram")
    suffixes = counts.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(order)))
    ).select(
        "n",
        gram_suffix(full_gram, n).alias("gram"),
        gram_suffix(full_gram, F.least(n + 1, F.lit(order))).alias("longer"),
        "count",
    )
    return (
        suffixes.groupBy("n", "gram")
        .agg(F.count_distinct("longer").alias("preceded"), F.sum("count").alias("uses"))
        .withColumn(
            "count", F.when(n == order, F.col("uses")).otherwise(F.col("preceded"))
        )
        .drop("preceded")
    )
