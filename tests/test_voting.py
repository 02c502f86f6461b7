"""Vote totals must be exact even though individual votes are not shuffled."""

from __future__ import annotations

from collections import Counter
from random import Random

from tests.comparing import sort_rows, collect_sorted_rows, get_shuffle_records_written
from tests.making import create_df
from tillhouse.operators import voting

PURCHASES_SCHEMA = "customerid BIGINT, productid BIGINT"
VOTES_SCHEMA = "productid BIGINT, other_productid BIGINT, vote BIGINT"


def test_top_scores_match_reference_for_retail_customers_and_resellers(
    spark, monkeypatch
):
    monkeypatch.setattr(voting, "RESELLER_ABOVE", 12)
    monkeypatch.setattr(voting, "VOTES_PER_BLOCK", 150)
    rng = Random(2)
    product_ids = [-(2**62), *range(30), 2**62]
    purchases = {n: rng.sample(product_ids, rng.randint(1, 20)) for n in range(-5, 40)}
    votes = [
        (source_id, candidate_id, rng.randrange(3))
        for source_id in product_ids[5:]
        for candidate_id in rng.sample(product_ids, 4)
    ]
    expected = []
    for customerid, purchased_ids in purchases.items():
        scores = Counter()
        for source_id, candidate_id, vote in votes:
            if source_id in purchased_ids and candidate_id not in purchased_ids:
                scores[candidate_id] += vote
        top_ids = sorted(scores, key=lambda productid: (-scores[productid], productid))[
            :3
        ]
        expected += [
            (customerid, productid, scores[productid]) for productid in top_ids
        ]

    purchases_df = create_df(
        spark,
        PURCHASES_SCHEMA,
        [(n, productid) for n in purchases for productid in purchases[n]],
    )
    assert collect_sorted_rows(
        voting.top_voted_products(
            purchases_df, create_df(spark, VOTES_SCHEMA, votes), 3
        )
    ) == sort_rows(expected)
    assert (
        collect_sorted_rows(
            voting.top_voted_products(
                purchases_df, create_df(spark, VOTES_SCHEMA, []), 3
            )
        )
        == []
    )


def test_shuffles_far_fewer_records_than_votes(spark):
    purchases_df = spark.range(210_000).selectExpr(
        "id % 7000 AS customerid", "id div 7000 AS productid"
    )
    votes_df = spark.range(450).selectExpr(
        "id % 30 AS productid", "id + 100 AS other_productid", "id AS vote"
    )
    records_before = get_shuffle_records_written(spark)
    actual = collect_sorted_rows(voting.top_voted_products(purchases_df, votes_df, 1))
    assert get_shuffle_records_written(spark) - records_before < 2 * 210_000
    assert actual == [(customerid, 549, 449) for customerid in range(7000)]
