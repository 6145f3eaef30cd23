"""Test exact deduplication against SQL and pure-Python reference implementations."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from popstrata.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    find_heavy_hitters,
    text_digest,
)
from popstrata.llm.jobs import EXACT_DUPLICATES_SQL, exact_duplicates
from popstrata.workspace import measure
from tests.building import max_partition_rows, get_physical_plan
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, write_documents

DOCUMENT_ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + i, "the  hot\ttext" if i % 2 else "the hot text") for i in range(90)),
    *((300 + i, f"text {i % 40}") for i in range(60)),
    (400, " the hot text"),
    (401, "the\u00a0hot text"),
]


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))
        for ids in groups.values()
    ]


@pytest.fixture
def mostly_copies(spark):
    text = F.when(F.col("id") % 4 == 0, F.col("id").cast("string")).otherwise("copy")
    return spark.range(8_000, numPartitions=4).select("id", text).toDF("doc_id", "text")


@pytest.mark.parametrize("counters", [4, 1024])
def test_duplicate_groups_are_independent_of_heavy_hitter_selection(spark, counters):
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in expected_duplicate_groups(DOCUMENT_ROWS)
        for doc_id in ids
    ]
    assert_same_rows(
        find_duplicate_groups(make_documents(spark, DOCUMENT_ROWS), counters).drop(
            "digest"
        ),
        expected,
    )


@pytest.mark.parametrize("counters", [4, 1024])
def test_dedup_keeps_one_full_row_per_text(spark, counters):
    docs = make_documents(spark, DOCUMENT_ROWS)
    deduped_df = drop_exact_duplicates(docs, counters)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "digest"),
        [(ids[0], "mine") for ids in expected_duplicate_groups(DOCUMENT_ROWS)],
    )


def test_report_matches_reference_sql(spark, sample_dir, tmp_path):
    for data_dir in (sample_dir, write_documents(spark, tmp_path, DOCUMENT_ROWS)):
        assert_matches_sql(
            exact_duplicates(spark, data_dir), EXACT_DUPLICATES_SQL, data_dir
        )


def test_small_sketch_finds_heavy_hitter_with_exact_count(mostly_copies):
    heavy_hitters = find_heavy_hitters(
        measure(mostly_copies.select("doc_id", text_digest())), counters=16
    )
    assert_same_rows(heavy_hitters.drop("digest"), [(1, 6_000)])


def test_heavy_hitter_does_not_cause_partition_skew(mostly_copies, as_if_large):
    groups = find_duplicate_groups(mostly_copies)
    assert max_partition_rows(groups) <= 2_000
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(groups))
