"""Test the output of each pipeline stage and the behaviour common to all text jobs."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table

STAGES = dict(corpus_pipeline.STAGES)

JOBS = [
    jobs.near_duplicate_groups,
    jobs.quality_verdicts,
    jobs.repeated_passages,
    jobs.class_model_scores,
    jobs.source_mix,
    jobs.benchmark_overlaps,
    jobs.shard_manifest,
    jobs.secret_findings,
    jobs.token_counts,
    corpus_pipeline.run,
]

# Ids of the edge-case documents that each stage drops, one entry per dropped row.
EXPECTED_DROPPED_IDS = {
    "quality": [-3, -2, -1, 0, 1, 2, 3, 4],
    "near_duplicates": [-2, -1, 7, 9, 17],
    "decontamination": [],
    "sharding": [],
}


@pytest.mark.parametrize("job", JOBS)
def test_empty_corpus_returns_empty_result(spark, side_by_side, empty_corpus, job):
    assert side_by_side(lambda _, job: job(spark, empty_corpus).collect()) == []


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_expected_rows_and_columns_on_edge_cases(
    spark, side_by_side, odd_corpus, name
):
    def run_case(_, name):
        docs = read_table(spark, odd_corpus, "documents")
        result = STAGES[name](spark, docs, odd_corpus).toArrow()
        input_counts = Counter(doc_id for doc_id, _, _ in make_edge_case_documents())
        output_counts = Counter(result["doc_id"].to_pylist())
        if name == "mixing":
            assert all(
                output_counts[doc_id] <= 3 * input_counts[doc_id]
                for doc_id in input_counts
            )
            assert (
                not output_counts.keys() & {-3, -2, -1}
                and max(output_counts.values()) >= 3
            )
        else:
            assert output_counts + Counter(EXPECTED_DROPPED_IDS[name]) == input_counts
        passthrough_columns = set(CLASHING_NAMES) - (
            {"shard", "SLOT"} if name == "sharding" else set()
        )
        assert all(
            set(result[column].to_pylist()) == {column}
            for column in passthrough_columns
        )
        assert name == "sharding" or result.column_names == docs.columns

    side_by_side(run_case)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    item = generate_text(200, 30)
    clean_docs = [
        (doc_id, generate_text(doc_id, 2000), "b" if doc_id < 4 else "a")
        for doc_id in range(24)
    ]
    low_quality_docs = [
        (30 + n, " ### ".join(generate_text(30 + n, 200).split()), "b")
        for n in range(3)
    ]
    injected_docs = [
        (40, clean_docs[0][1], "b"),
        (41, f"{generate_text(41, 100)} {item}", "b"),
        (42, None, "b"),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=clean_docs + low_quality_docs + injected_docs,
        labels=[(doc_id, 1, 0) for doc_id in range(0, 24, 2)],
        benchmark=[(1, item)],
    )
    sharded_rows = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "source", "doc_id", "shard", "slot"
    )
    assert Counter(row[1] for row in sharded_rows if row[0] == "b") == dict.fromkeys(
        range(4), 3
    )
    assert sum(row[0] == "a" for row in sharded_rows) == 12
    assert len({row[2:] for row in sharded_rows}) == len(sharded_rows)
