"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
import xxhash

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import split_lowercase_words, make_edge_case_documents
from tests.making import create_df
from tillhouse.llm import jobs, vantage_trees


def reference_simhash(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def test_near_duplicate_groups_match_brute_force_for_edge_case_documents(
    spark, odd_corpus
):
    doc_fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text, _ in make_edge_case_documents()
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= 4
        ],
    )
    assert max(map(len, components.values())) > 1

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                i
                for i, other in doc_fingerprints
                if other in components[fingerprint] and i is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert collect_sorted_rows(
        jobs.near_duplicate_groups(spark, odd_corpus)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("distance", "shard_size", "task_rows"),
    [(4, 100, 10**6), (4, 2000, 700), (0, 100, 500), (7, 300, 10**6)],
)
def test_hamming_edges_preserve_connectivity_across_branches_shards_and_tiles(
    spark, side_by_side, monkeypatch, distance, shard_size, task_rows
):
    def run_case(folder, distance, shard_size, task_rows):
        rng, fingerprints = Random(distance), set()
        for _ in range(600):
            fingerprint = rng.getrandbits(64)
            for _ in range(4):
                fingerprint ^= sum(
                    1 << bit
                    for bit in rng.sample(range(64), distance + rng.randint(0, 1))
                )
                fingerprints.add(fingerprint)
        fingerprints |= {rng.getrandbits(14) << 50 for _ in range(500)}
        unsigned = np.array(sorted(fingerprints), np.uint64)
        signed = unsigned.view(np.int64)
        reference_edges = signed[
            np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned) <= distance)
        ].tolist()

        fingerprints_df = create_df(spark, "fingerprint BIGINT", zip(signed.tolist()))
        actual_edges = collect_sorted_rows(
            vantage_trees.find_hamming_edges(
                fingerprints_df, distance, shard_size, task_rows
            )
        )
        assert reference_connected_components(
            signed.tolist(), actual_edges
        ) == reference_connected_components(signed.tolist(), reference_edges)

    monkeypatch.setattr(vantage_trees, "_LEAF_COMPARISONS", 2000)
    side_by_side(run_case)
