"""Test that co-purchase and itemset counts are exact without fully self-joining large baskets."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted_rows, get_shuffle_records_written
from tests.making import create_df
from tillhouse.operators import joins
from tillhouse.operators.baskets import (
    find_frequent_itemsets,
    top_co_purchased_products,
)


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    rng = Random(5)
    sizes = [45, 45, 40, 30, 12, 9, 9, *rng.choices(range(1, 7), k=60)]
    return [sorted(rng.sample(range(50 if size > 6 else 25), size)) for size in sizes]


def create_order_lines_df(spark, baskets):
    rows = [
        (orderid, productid)
        for orderid, basket in enumerate(baskets)
        for productid in basket
    ]
    return create_df(spark, "orderid BIGINT, productid BIGINT", rows)


def expected_top_two_copurchases(baskets) -> list[tuple]:
    pair_counts = defaultdict(Counter)
    for basket in baskets:
        for product, other_product in permutations(basket, 2):
            pair_counts[product][other_product] += 1
    return sort_rows(
        (product, rank, other_product, counts[other_product])
        for product, counts in pair_counts.items()
        for rank, other_product in enumerate(
            sorted(counts, key=lambda p: (-counts[p], p))[:2], start=1
        )
    )


@pytest.mark.parametrize("small", [0, 8])
def test_top_copurchases_match_brute_force(spark, baskets, small):
    actual_df = top_co_purchased_products(
        create_order_lines_df(spark, baskets), top_n=2, small=small
    )
    assert collect_sorted_rows(
        actual_df, *actual_df.columns[:4]
    ) == expected_top_two_copurchases(baskets)


def test_frequent_itemsets_match_brute_force(spark, baskets):
    expected, size = [], 2
    while True:
        counts = Counter(
            itemset for basket in baskets for itemset in combinations(basket, size)
        )
        frequent_itemsets = [
            (list(itemset), count) for itemset, count in counts.items() if count >= 6
        ]
        if not frequent_itemsets:
            break
        expected, size = expected + frequent_itemsets, size + 1
    assert size > 3
    assert collect_sorted_rows(
        find_frequent_itemsets(create_order_lines_df(spark, baskets), 6, small=8)
    ) == sort_rows(expected)


def test_full_catalogue_order_avoids_pair_explosion(spark):
    large_order_df = spark.range(100_000).selectExpr(
        "-1L AS orderid", "id AS productid"
    )
    lines_df = large_order_df.union(
        create_order_lines_df(spark, [[7, 8, 9], [7, 8, 9], [9, 500]])
    )

    copurchases_df = top_co_purchased_products(lines_df, top_n=2).filter(
        "productid IN (0, 500)"
    )
    assert collect_sorted_rows(
        copurchases_df, "productid", "other_productid", "shared_orders"
    ) == [
        (0, 1, 1),
        (0, 2, 1),
        (500, 0, 1),
        (500, 9, 2),
    ]
    assert collect_sorted_rows(find_frequent_itemsets(lines_df, 3)) == [
        ([7, 8], 3),
        ([7, 8, 9], 3),
        ([7, 9], 3),
        ([8, 9], 3),
    ]


def test_pairs_from_large_overlapping_orders_are_distributed_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 16)
    rng = Random(7)
    baskets = [rng.sample(range(200), 120) for _ in range(20)]
    lines_df = create_order_lines_df(spark, baskets)
    pairs_df = joins.tiled_join(
        lines_df, lines_df.toDF("orderid", "other"), ["orderid"]
    )
    partition_counts = collect_sorted_rows(
        pairs_df.groupBy("orderid", F.spark_partition_id()).count(), "count"
    )
    assert (
        sum(count for (count,) in partition_counts) == 20 * 120**2
        and max(partition_counts)[0] < 120**2 / 2
    )

    actual_df = top_co_purchased_products(lines_df, top_n=2)
    assert collect_sorted_rows(
        actual_df, *actual_df.columns[:4]
    ) == expected_top_two_copurchases(baskets)


def test_top_copurchases_are_exact_when_product_pairs_are_split_across_tasks(
    spark, baskets, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.baskets.PAIRS_PER_TASK", 250)
    actual_df = top_co_purchased_products(
        create_order_lines_df(spark, baskets), top_n=2, small=8
    )
    assert collect_sorted_rows(
        actual_df, *actual_df.columns[:4]
    ) == expected_top_two_copurchases(baskets)


def test_small_baskets_shuffle_fewer_records_than_pair_count(spark, as_if_large):
    rng = Random(8)
    baskets = [rng.sample(range(2000), 30) for _ in range(200)]
    shuffle_records_before = get_shuffle_records_written(spark)
    actual_df = top_co_purchased_products(
        create_order_lines_df(spark, baskets), top_n=2
    )
    assert collect_sorted_rows(
        actual_df, *actual_df.columns[:4]
    ) == expected_top_two_copurchases(baskets)
    assert (
        0
        < get_shuffle_records_written(spark) - shuffle_records_before
        < 200 * 30 * 29 / 2
    )
