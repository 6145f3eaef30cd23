"""Test SimHash fingerprints, edges and connected components against an all-pairs Python reference."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from popstrata.llm.jobs import near_duplicates
from popstrata.llm.simhash import drop_near_duplicates, find_hamming_edges
from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    random_prose,
    write_documents,
)


def simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]


@pytest.fixture(scope="module")
def rows():
    """Edge-case rows, unrelated texts, and a chain of near duplicates made by single-word edits."""
    rng = Random(1)
    words = random_prose(rng, 600).split()
    variants = []
    for _ in range(60):
        words[rng.randrange(len(words))] = random_prose(rng, 1)
        variants.append(" ".join(words))
    texts = variants + [random_prose(rng, 80) for _ in range(20)]
    return [
        *EDGE_CASE_ROWS,
        *zip(rng.sample(range(100, 999), len(texts)), texts, strict=True),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = reference_components(distinct, find_close_pairs(distinct, 2))
    assert max(map(len, components.values())) > 3

    def min_doc_id(component):
        return min(
            {doc_id for doc_id, value in fingerprints if value in component} - {None},
            default=None,
        )

    report = [
        (doc_id, f"{value:016x}", min_doc_id(components[value]))
        for doc_id, value in fingerprints
    ]
    return report, list(map(min_doc_id, set(components.values())))


def test_components_match_all_pairs_reference(
    spark, tmp_path, rows, expected, at_any_size
):
    assert_same_rows(
        near_duplicates(spark, write_documents(spark, tmp_path, rows)), expected[0]
    )


def test_dedup_keeps_one_full_row_per_component(spark, rows, expected):
    docs = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "fingerprint"),
        [(doc_id, "mine") for doc_id in expected[1]],
    )


@pytest.mark.parametrize(
    ("limit", "segments", "bucket_size"),
    [(0, 2, 4), (2, 2, 999), (2, 2, 4), (3, 2, 4), (4, 3, 999)],
)
def test_edges_connect_all_close_pairs_even_in_oversized_buckets(
    spark, limit, segments, bucket_size
):
    rng = Random(2)
    centres = [0, -1, -(2**63), *(rng.randrange(-(2**63), 2**63) for _ in range(9))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(63), n % 7)) for n in range(25)
    ]
    fingerprints = {
        centre ^ mask for centre in centres for mask in rng.sample(flip_masks, 20)
    }
    fingerprints_df = frame(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_rows(
        find_hamming_edges(fingerprints_df, limit, segments, bucket_size)
    )
    assert all(0 < hamming_distance(*edge) <= limit for edge in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, limit)
    )


def test_hot_segment_avoids_all_pairs_comparison(spark):
    fingerprint_rows = [(n << 32,) for n in Random(3).sample(range(2**20), 3_000)]
    edges = collect_rows(
        find_hamming_edges(frame(spark, fingerprint_rows, "fingerprint long"), 2)
    )
    fingerprints = [value for (value,) in fingerprint_rows]
    assert len(edges) < 5 * len(fingerprints)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, 2)
    )
