"""Test likelihoods against a reference model, and quality and toxicity scoring on held-out text."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from functools import cache
from random import Random
from unittest.mock import patch

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from popstrata.llm import ngrams
from popstrata.llm.jobs import quality_scores, toxicity_scores
from popstrata.llm.kneser_ney import KneserNey
from popstrata.llm.ngrams import BOUNDARY, count_ngrams, sum_weights
from popstrata.llm.quality import drop_low_quality, score_quality, single_spaced
from popstrata.llm.tables import read_table
from popstrata.llm.toxicity import (
    ToxicityModel,
    _drop_near_duplicate_examples,
    log_ratio_weights,
    train_toxicity,
    words,
)
from popstrata.operators.lookup import BROADCAST_BYTES_CONF
from tests.building import frame, get_physical_plan, settings
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.plain_models import ReferenceKneserNey, extract_ngrams
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    write_documents,
    write_table,
)


def compute_total_scores(docs, weights, normalizer, order, **options):
    sums = sum_weights(docs, weights, normalizer, order, ["doc_id"], **options)
    return [total for _, _, total in sorted(collect_rows(sums))]


@pytest.mark.parametrize(
    ("spelling", "order"), [(words, 1), (single_spaced, 4), (words, 7)]
)
def test_log_likelihoods_match_reference_regardless_of_hot_ngrams(
    spark, spelling, order
):
    rng = Random(1)
    train_texts = [random_prose(rng, 150, lang) for lang in ("aa", "bb") * 6] + [""]
    texts = [
        train_texts[0],
        random_prose(rng, 99),
        random_prose(rng, 99, "bb").upper(),
        *EDGE_CASE_TEXTS,
    ]
    counts = Counter(
        g
        for text in train_texts
        for g in extract_ngrams(spelling(text.encode()), order)
    )
    probability = cache(ReferenceKneserNey(counts, order).probability)
    context = next(iter(counts))[:-1]
    assert sum(
        probability(context + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    normalized_texts = [spelling((text or "").encode()) for text in texts]
    expected = [
        sum(math.log(probability(g)) for g in extract_ngrams(normalized, order))
        for normalized in normalized_texts
    ]

    counts_df = count_ngrams(
        make_documents(spark, enumerate(train_texts)), spelling, order
    )
    docs = make_documents(spark, enumerate(texts))
    weights = KneserNey(counts_df, order).log_weights()
    all_hot_scores = compute_total_scores(docs, weights, spelling, order)
    assert all_hot_scores == pytest.approx(expected, rel=1e-5)
    with patch.object(ngrams, "_BYTES_AT_ONCE", 9_999):
        assert (
            compute_total_scores(docs, weights, spelling, order, hot_grams=10)
            == all_hot_scores
        )


@given(
    st.binary()
    | st.text().map(str.encode)
    | st.text("aZ9_ é—İ\u0301\x1c").map(str.encode)
)
def test_words_extracts_runs_of_unicode_letters_marks_and_numbers(text):
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.decode(errors="replace").lower())
    assert words(text) == BOUNDARY.join(token.encode() for token in tokens)


def test_log_ratio_matches_full_per_class_models(spark):
    rng, order = Random(2), 3
    texts = [random_prose(rng, 3_000), random_prose(rng, 400) + " taxzo tazzo" * 20]
    counts = [Counter(extract_ngrams(words(text.encode()), order)) for text in texts]
    pooled = counts[0] + counts[1]
    sizes = [count.total() for count in counts]
    pooled_model = ReferenceKneserNey(pooled, order)

    def toxic_posterior(gram):
        rates = [
            sizes[0] / (sizes[0] + 2 * sizes[1]),
            2 * sizes[1] / (sizes[0] + 2 * sizes[1]),
        ]
        observed_expected = [
            (counts[label][gram], rates[label] * pooled[gram]) for label in (0, 1)
        ]
        likelihood = math.prod((o / e) ** o for o, e in observed_expected)
        odds = math.exp(-10 / 2) * (
            likelihood
            if observed_expected[1][0] > observed_expected[1][1]
            else 1 / likelihood
        )
        return odds / (1 + odds)

    def probability(label, gram):
        continuations = pooled_model.following.get(gram[:-1], {})
        backoff_prob = pooled_model.probability(gram[1:])
        class_share = sum(
            (1 - toxic_posterior(g)) * counts[label][g] for g in continuations
        ) + sizes[label] / sum(sizes)
        class_share /= (
            sum((1 - toxic_posterior(g)) * pooled[g] for g in continuations) + 1
        )
        weighted_counts = [
            (g, toxic_posterior(g), counts[label][g]) for g in continuations
        ]
        weighted_counts += [
            (g, (1 - toxic_posterior(g)) * class_share, pooled[g])
            for g in continuations
        ]
        context_seen = any(counts[label][g] for g in continuations)
        unseen_mass = (
            0
            if context_seen
            else sum(map(toxic_posterior, continuations)) * sizes[label] / sum(sizes)
        )
        total = unseen_mass + sum(weight * n for _, weight, n in weighted_counts)
        backoff_mass = unseen_mass + sum(
            weight * pooled_model.discount(n, order) for _, weight, n in weighted_counts
        )
        discounted_count = sum(
            weight * (n - pooled_model.discount(n, order))
            for g, weight, n in weighted_counts
            if g == gram
        )
        return (
            (discounted_count + backoff_mass * backoff_prob) / total
            if total
            else backoff_prob
        )

    for label in (0, 1):
        assert sum(
            probability(label, b"ta" + bytes([b])) for b in range(256)
        ) == pytest.approx(1)
    test_texts = ["", "taxzo", random_prose(rng, 50), "Tazzo, ne unknown!"]
    expected = [
        sum(
            math.log(probability(1, g) / probability(0, g))
            for g in extract_ngrams(normalized, order)
        )
        for normalized in (words(test_text.encode()) for test_text in test_texts)
    ]
    rows = [
        (int.from_bytes(b"\1" + g, "big"), *(c[g] for c in (*counts, pooled)))
        for g in pooled
    ]
    counts_df = frame(spark, rows, "gram long, ordinary long, toxic long, count long")
    weights = log_ratio_weights(counts_df, order, min_ratio=2, min_evidence=10)
    actual = compute_total_scores(
        make_documents(spark, enumerate(test_texts)), weights, words, order
    )
    assert actual == pytest.approx(expected, abs=1e-3) and actual[1] > 3


def test_per_language_thresholds_drop_all_low_quality_variants(spark, at_any_size):
    rng = Random(3)
    clean_rows = [
        (n, random_prose(rng, 120, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 150)
    ]
    # Synthetic low-quality text: all caps, symbols, repeated words and random characters.
    noisy_texts = [
        random_prose(rng, 99).upper(),
        random_prose(rng, 99).replace(" ", "### "),
        "ta " * 50 + "ne " * 50,
        "".join(rng.choices("qwxyzjf ", k=500)),
    ]
    unknown_lang_rows = [(500 + n, "qwx zjf yqw " + str(n), None) for n in range(5)]
    noisy_rows = [
        (900 + n, text, "aa") for n, text in enumerate([*noisy_texts, None, " \n"])
    ]
    docs = make_documents(
        spark, clean_rows + clean_rows[:1] + unknown_lang_rows + noisy_rows
    )
    trusted_df = frame(spark, [(n,) for n in (*range(260), 0, None)], "doc_id long")
    filtered_df = drop_low_quality(docs, trusted_df, min_trusted=10)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang"), clean_rows + clean_rows[:1]
    )


def test_noisy_low_resource_language_is_calibrated_on_trusted_texts(spark):
    rng, langs = Random(8), ["aa"] * 200 + ["bb"] * 40
    clean_rows = [
        (n, random_prose(rng, 120, lang), lang) for n, lang in enumerate(langs)
    ]
    # Synthetic low-quality text: random characters.
    noisy_rows = [
        (500 + n, "".join(rng.choices("qwxyzjf ", k=300)), "bb") for n in range(90)
    ]
    scores = score_quality(
        make_documents(spark, clean_rows + noisy_rows),
        make_documents(spark, clean_rows),
    ).collect()
    assert sorted(row.doc_id for row in scores if row.kept) == list(
        range(len(clean_rows))
    )

    def p90_perplexity(rows):
        return sorted(row.perplexity for row in rows)[math.ceil(0.9 * len(rows)) - 1]

    held_out_rows = [row for row in scores if row.kept and row.text_hash % 5 == 0]
    for lang in ("aa", "bb"):
        lang_rows = [row for row in held_out_rows if row.lang == lang]
        weight = len(lang_rows) / (len(lang_rows) + 20)
        expected = (
            3
            * p90_perplexity(lang_rows) ** weight
            * p90_perplexity(held_out_rows) ** (1 - weight)
        )
        assert lang_rows[0].threshold == pytest.approx(expected, rel=0.002)


def test_threshold_is_scaled_quantile_of_held_out_trusted_perplexities(spark):
    rng = Random(4)
    docs = make_documents(spark, [(n, random_prose(rng, 30), "aa") for n in range(200)])
    scores = score_quality(docs, docs, quantile=0.75, tolerance=1.5).collect()
    held_out = sorted(row.perplexity for row in scores if row.text_hash % 5 == 0)
    (threshold,) = {row.threshold for row in scores}
    assert threshold == pytest.approx(
        1.5 * held_out[math.ceil(0.75 * len(held_out)) - 1], rel=0.002
    )


def test_only_blank_rows_are_rejected_without_trusted_texts(spark):
    scores = score_quality(
        make_documents(spark, EDGE_CASE_ROWS), frame(spark, [], "doc_id long")
    )
    expected = [
        (doc_id, bool((text or "").encode().split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(scores.select("doc_id", "kept"), expected)


def test_quality_filter_agrees_with_sample_labels(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    scores = quality_scores(spark, sample_dir).join(labels, "doc_id")
    pass_rates = dict(
        scores.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def insert_insults(rng, text):
    """Insert three synthetic insults with shared stems and random suffixes into ``text``."""
    tokens = text.split()
    for _ in range(3):
        insult = rng.choice(["grozz", "tamub"]) + random_prose(rng, 1)
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def test_detects_held_out_toxicity_despite_flipped_labels_and_near_duplicates(
    spark, tmp_path
):
    rng = Random(5)
    true_labels = {n: int(n % 6 == 0) for n in range(100, 700)}
    texts = {n: random_prose(rng, 120, rng.choice(["aa", "bb"])) for n in true_labels}
    texts |= {n: insert_insults(rng, texts[n]) for n in true_labels if true_labels[n]}
    for n in range(1_000, 1_300):
        true_labels[n], texts[n] = 1, f"{texts[102]} {n}"

    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    # Flip every held-out label so that label leakage fails the test.
    labels = [(n, None, label ^ is_held_out(n)) for n, label in true_labels.items()] + [
        (0, 1, None)
    ]
    write_table(spark, tmp_path, "labels", labels)
    scores = toxicity_scores(
        spark, write_documents(spark, tmp_path, [*texts.items(), *EDGE_CASE_ROWS])
    )
    scores = scores.collect()
    assert len(scores) == len(texts) + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    held_out_rows = [
        row for row in scores if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in held_out_rows} == set(
        filter(is_held_out, true_labels)
    )
    assert sum(row.predicted != true_labels[row.doc_id] for row in held_out_rows) <= 2


def test_rare_insult_scores_above_equally_rare_benign_word(spark):
    rng = Random(6)
    rows = [(n, random_prose(rng, 40), int(n % 4 == 0)) for n in range(80)]
    # Synthetic (benign, insult) pairs with the same character pattern, each in one to three texts.
    pairs = [("bcbbc", "fgffg"), ("hjhhj", "qwqqw"), ("xyxxy", "z7zz7")]
    for frequency, pair in enumerate(pairs, 1):
        for toxic in (0, 1) * frequency:
            rows.append((len(rows), f"{random_prose(rng, 40)} {pair[toxic]}", toxic))
    model = train_toxicity(frame(spark, rows, "doc_id long, text string, toxic int"))
    test_docs = make_documents(
        spark, enumerate(word for pair in pairs for word in pair)
    )
    ratios = {
        row.text: row.log_ratio for row in model.score(test_docs, ["text"]).collect()
    }
    assert all(ratios[insult] > ratios[benign] + 1e-5 for benign, insult in pairs)


def test_weights_are_joined_only_above_broadcast_limit_with_same_scores(spark):
    def compute_weight(gram):
        return (gram % 1_000 + 1) / 1_000

    start, end = (int.from_bytes(b"\1" + gram, "big") for gram in (b"a\0\0", b"e\0\0"))
    gram, rng = F.col("id"), Random(9)
    weights = spark.range(start, end).select(gram, compute_weight(gram), gram % 7 + 1)
    model = ToxicityModel(weights.toDF("gram", "weight", "uses"), order=3)
    # Random letters, chosen so that most n-grams have a weight.
    texts = ["".join(rng.choices("abcdez ", k=200)) for _ in range(20)] + [""]
    expected = []
    for text in texts:
        grams = [
            int.from_bytes(b"\1" + g, "big")
            for g in extract_ngrams(words(text.encode()), 3)
        ]
        expected.append(
            sum(compute_weight(g) for g in grams if start <= g < end) / len(grams)
        )

    docs = frame(spark, enumerate(texts), "doc_id long, text string")
    broadcast_scores = model.score(docs)
    with settings(spark, {BROADCAST_BYTES_CONF: "5000000"}):
        join_scores = model.score(docs)
    assert "Exchange" not in get_physical_plan(
        broadcast_scores
    ) and "Join" in get_physical_plan(join_scores)
    assert [
        row.log_ratio for row in sorted(broadcast_scores.collect())
    ] == pytest.approx(expected)
    assert sorted(join_scores.collect()) == sorted(broadcast_scores.collect())


def test_dedup_drops_near_duplicates_but_keeps_examples_sharing_one_line(
    spark, at_any_size
):
    rng = Random(7)
    shared_line = random_prose(rng, 60)
    distinct_rows = [
        (n or None, f"{shared_line} {random_prose(rng, 30)}", 0) for n in range(40)
    ]
    near_duplicates = [
        (100 + n, f"{text} {n}", 0) for n, (_, text, _) in enumerate(distinct_rows)
    ]
    # With 100, 80 and 79 shingles, the second just meets the similarity threshold against the first.
    token_ranges = [range(104), range(84), range(21, 104)]
    boundary_rows = [
        (300 + n, " ".join(map(str, tokens)), 0)
        for n, tokens in enumerate(token_ranges)
    ]
    expected = [
        *distinct_rows,
        boundary_rows[0],
        boundary_rows[2],
        (400, distinct_rows[1][1], 1),
        (401, None, 0),
    ]
    examples = frame(
        spark,
        [*expected, *near_duplicates, boundary_rows[1], expected[0]],
        "doc_id long, text string, toxic int",
    )
    assert_same_rows(_drop_near_duplicate_examples(examples), expected)


@pytest.mark.parametrize(("label", "is_toxic"), [(None, False), (0, False), (1, True)])
def test_score_is_constant_when_a_class_is_missing(spark, label, is_toxic):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    model = train_toxicity(docs.withColumn("toxic", F.lit(label).cast("int")), order=3)
    (score,) = {row.score for row in model.score(docs).collect()}
    assert (score >= 0.5) == is_toxic
