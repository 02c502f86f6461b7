"""Join-based claim resolution must match processing the claimants sequentially."""

from __future__ import annotations

from random import Random

import pytest

from tests.comparing import collect_sorted_rows
from tests.making import create_df
from tillhouse.operators import claims


@pytest.fixture(autouse=True)
def short_queues(monkeypatch) -> None:
    monkeypatch.setattr(claims, "QUEUE_LENGTH", 150)


def collect_rejected_claimants(spark, keys_by_claimant) -> list[int]:
    rows = [
        (claimant, key)
        for claimant, keys in enumerate(keys_by_claimant)
        for key in keys
    ]
    rejected_df = claims.find_losing_claimants(
        create_df(spark, "who BIGINT, seat BIGINT", rows), "who", ["seat"]
    )
    return [claimant for (claimant,) in collect_sorted_rows(rejected_df)]


def test_conflict_chain_rejects_alternate_claimants(spark):
    keys_by_claimant = [(claimant, claimant + 1) for claimant in range(401)]
    assert collect_rejected_claimants(spark, keys_by_claimant) == list(range(1, 401, 2))


def test_single_conflict_rejects_entire_multi_key_claim(spark):
    assert collect_rejected_claimants(
        spark, [[0], range(400), range(1, 400), [399]]
    ) == [1, 3]


def test_overlapping_claims_with_hot_key_match_sequential_reference(spark):
    rng = Random(6)
    keys_by_claimant = [
        {n, n + 2, rng.choice([-1, n, n, n, n, n + 4, n + 5])} for n in range(400)
    ]
    keys_by_claimant += [{n, n + 1} for n in range(1000, 1600) if n % 100]
    claimed_keys, expected = set(), []
    for claimant, keys in enumerate(keys_by_claimant):
        if keys & claimed_keys:
            expected.append(claimant)
        else:
            claimed_keys |= keys
    assert collect_rejected_claimants(spark, keys_by_claimant) == expected
