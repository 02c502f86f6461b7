"""Test targets against iterative redistribution, and quotas against sequential seat allocation."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import make_edge_case_documents, split_words
from tests.making import create_df
from tillhouse.llm import jobs
from tillhouse.llm.apportionment import sainte_lague
from tillhouse.llm.mixing import plan_mix


def expected_source_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: float(words_per_weight * weight)
                for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_source_mix_meets_targets_within_one_block_on_edge_cases(spark, odd_corpus):
    sizes, source_by_doc = Counter(), {}
    for doc_id, text, source in make_edge_case_documents():
        sizes[source] += len(split_words(text))
        source_by_doc[doc_id, len(split_words(text))] = source
    targets = expected_source_targets(sizes)
    sampled_words = Counter()
    actual = collect_sorted_rows(jobs.source_mix(spark, odd_corpus))
    assert len(actual) == len(make_edge_case_documents())
    for doc_id, size, source_size, target, num_words in actual:
        source = source_by_doc[doc_id, size]
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= num_words <= 3 * size
        sampled_words[source] += num_words
    assert all(abs(sampled_words[source] - targets[source]) <= 128 for source in sizes)


@pytest.mark.parametrize(("seats", "shards"), [(2, 3), (61, 4), (5000, 7)])
def test_quotas_match_sequential_highest_quotient_allocation(
    spark, side_by_side, seats, shards
):
    def run_case(_, seats, shards):
        votes = [9000, 30, 30, 10, 90, *Random(seats).choices(range(1, 400), k=12)]
        allocated, expected = [0] * len(votes), []
        for shard in range(shards):
            prev_allocated = list(allocated)
            for _ in range(seats // shards + (shard < seats % shards)):
                allocated[
                    max(
                        range(len(votes)),
                        key=lambda p: Fraction(votes[p], 2 * allocated[p] + 1),
                    )
                ] += 1
            expected += [
                (p, shard, prev_allocated[p], allocated[p] - prev_allocated[p])
                for p in range(len(votes))
            ]
        parties = create_df(
            spark, "party INT, votes DOUBLE", enumerate([*votes, 0, None])
        )
        assert collect_sorted_rows(sainte_lague(parties, seats, shards)) == sort_rows(
            expected
        )

    side_by_side(run_case)


def test_shards_meet_quotas_and_sampling_depends_only_on_seed(spark, as_if_large):
    rows = [(i, "w " * (5 + i % 30), "ab"[i % 4 == 0]) for i in range(240)]
    docs = create_df(spark, "doc_id INT, text STRING, source STRING", rows)

    def build_plan(docs, seed):
        return plan_mix(docs, F.lit(1), block_words=4, shards=3, seed=seed)

    plan = build_plan(docs, 0)
    pieces = collect_sorted_rows(plan.pieces)
    shard_word_counts = Counter()
    sampled_positions = defaultdict(list)
    for shard, doc_id, source, epoch, first_word, num_words in pieces:
        shard_word_counts["ab".index(source), shard] += num_words
        sampled_positions[doc_id, epoch] += range(first_word, first_word + num_words)
    assert shard_word_counts == {
        (source, shard): 4 * quota
        for source, shard, quota in collect_sorted_rows(plan.quotas)
    }
    partial_docs = [
        key
        for key, positions in sampled_positions.items()
        if positions != list(range(5 + key[0] % 30))
    ]
    assert len(partial_docs) <= 2
    assert (
        collect_sorted_rows(build_plan(docs.repartition(5), 0).pieces)
        == pieces
        != collect_sorted_rows(build_plan(docs, 1).pieces)
    )
