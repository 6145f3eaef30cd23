"""Test each pipeline stage and the handling of empty tables and lost shuffle files."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from popstrata.llm import jobs
from popstrata.llm.tables import SCHEMAS, read_table
from popstrata.workspace import spill
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    random_prose,
    write_documents,
    write_table,
)

REPORT_COLUMNS = {
    jobs.main_texts: "page_id url text n_chars",
    jobs.embedding_neighbours: "query_id rank vec_id score",
    jobs.toxicity_scores: "doc_id held_out score predicted log_ratio",
    jobs.near_duplicates: "doc_id fingerprint component_id",
    jobs.token_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    jobs.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    jobs.quality_scores: "doc_id lang perplexity threshold kept",
    jobs.packed_pieces: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    jobs.archive_round_trip: "page_id payload_bytes payload_digest record_type refers_to",
    jobs.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
    corpus_pipeline.run: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    return [write_table(spark, data_dir, table, []) for table in SCHEMAS][0]


@pytest.fixture(scope="module")
def planted_corpus(spark, tmp_path_factory):
    """Clean documents plus one each of: low quality, exact duplicate, near duplicate, fake email."""
    data_dir = tmp_path_factory.mktemp("planted_corpus")
    rng = Random(1)
    texts = dict(
        enumerate(random_prose(rng, 3_000 if n == 2 else 150) for n in range(200))
    )
    texts |= {
        201: texts[9].upper(),
        202: texts[1].replace(" ", "\n  ", 3),
        203: texts[2] + " ta",
        204: random_prose(rng, 300) + " ann@mail.example.org",
    }
    write_table(spark, data_dir, "labels", [(n, 1, 0) for n in range(150)])
    return write_documents(spark, data_dir, [(*row, "aa") for row in texts.items()])


def test_each_stage_drops_or_masks_its_target_document(spark, planted_corpus):
    docs, removed_ids = read_table(spark, planted_corpus, "documents"), {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_df, docs = docs, spill(stage(spark, docs, planted_corpus))
        assert docs.dtypes == input_df.dtypes
        removed_ids[name] = [
            row.doc_id for row in input_df.join(docs, "doc_id", "anti").collect()
        ]
    assert removed_ids == {
        "quality": [201],
        "exact_dedup": [202],
        "near_dedup": [203],
        "pii": [],
    }
    (masked,) = docs.join(input_df, ["doc_id", "text"], "anti").collect()
    assert masked.text.endswith(" [EMAIL]") and masked.n_chars == len(masked.text)
    assert_same_rows(
        corpus_pipeline.run(spark, planted_corpus),
        collect_rows(jobs.build_packing_report(docs)),
    )


def test_output_is_unchanged_after_shuffle_file_loss(spark, planted_corpus, request):
    expected = collect_rows(corpus_pipeline.run(spark, planted_corpus))
    request.getfixturevalue("as_if_large")
    request.getfixturevalue("losing_shuffle_files")
    assert_same_rows(corpus_pipeline.run(spark, planted_corpus), expected)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.PIPELINE_STAGES).values())
def test_each_stage_handles_edge_case_rows(spark, empty_corpus, stage):
    result = stage(spark, make_documents(spark, EDGE_CASE_ROWS), empty_corpus)
    assert {3, 7, 8, None} <= {row.doc_id for row in result.collect()}


@pytest.mark.parametrize("job", REPORT_COLUMNS)
def test_empty_tables_produce_empty_reports(spark, empty_corpus, job):
    report = job(spark, empty_corpus)
    assert (report.columns, report.collect()) == (REPORT_COLUMNS[job].split(), [])
