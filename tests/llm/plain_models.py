"""Textbook Kneser-Ney reference implementation that computes one probability at a time."""

from __future__ import annotations

from collections import Counter, defaultdict

from popstrata.llm.ngrams import BOUNDARY


def extract_ngrams(text_bytes: bytes, order: int) -> list[bytes]:
    padded = [
        BOUNDARY * (order - 1) + segment + BOUNDARY
        for segment in text_bytes.split(BOUNDARY)
    ]
    return [
        segment[i : i + order]
        for segment in padded
        for i in range(len(segment) - order + 1)
    ]


class ReferenceKneserNey:
    def __init__(self, counts: Counter[bytes], order: int) -> None:
        self.following = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram] = count
            count_freqs = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1.0, 1.5]
            if all(count_freqs[k] for k in (1, 2, 3, 4)):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimated = [
                    k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimated] if min(estimated) > 0 else self.discounts[n]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def discount(self, count: int, n: int) -> float:
        return self.discounts[n][min(count, 3)]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        counts = self.following.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not counts:
            return backoff_prob
        discount_mass = sum(
            self.discount(count, len(ngram)) for count in counts.values()
        )
        count = counts.get(ngram, 0)
        return (
            count - self.discount(count, len(ngram)) + discount_mass * backoff_prob
        ) / sum(counts.values())
