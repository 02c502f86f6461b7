"""Score candidate products by summing item-to-item votes over each customer's purchases.

Votes far outnumber purchases, so they are not shuffled. Customers are hash-partitioned into blocks,
each product's vote list is sent once to every block that purchased it, and each block outputs only
the top scores per customer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordered import top_n_per_group
from tillhouse.operators.tuning import estimate_task_count
from tillhouse.sources.scratch import materialize_all

# Approximate number of votes per block, which bounds the vote lists a task holds in memory.
VOTES_PER_BLOCK = 16_000_000

# Customers with more products than this are resellers, whose votes are summed across many tasks.
RESELLER_ABOVE = 10_000

_PURCHASES_PER_CHUNK = 10_000
_PURCHASE_KEY = ["customerid", "productid"]


def top_voted_products(purchases: DataFrame, votes: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` unpurchased products by `score` for each `customerid`.

    Args:
        purchases: distinct, non-null `customerid` and `productid` pairs. Read several times.
        votes: the integer `vote` that buying `productid` adds to the score of
            `other_productid`. Each product has votes for only a few others.
    """
    resellers, vote_lists = materialize_all(
        purchases.groupBy("customerid").count().filter(F.col("count") > RESELLER_ABOVE),
        votes.groupBy("productid")
        .agg(
            F.expr("sort_array(collect_list(struct(vote, other_productid))) AS ballot")
        )
        .selectExpr(
            "productid", "ballot.other_productid AS others", "ballot.vote AS votes"
        ),
    )
    reseller_purchases = purchases.join(resellers, "customerid", "left_semi")
    reseller_scores = (
        reseller_purchases.join(votes, "productid")
        .groupBy("customerid", F.col("other_productid").alias("productid"))
        .agg(F.sum("vote").alias("score"))
        .join(reseller_purchases, _PURCHASE_KEY, "left_anti")
    )
    retail_scores = _score_in_blocks(
        purchases.join(resellers, "customerid", "left_anti"), vote_lists, top_n
    )
    return retail_scores.unionByName(
        top_n_by_score(reseller_scores, top_n).drop("sort_position")
    )


def top_n_by_score(scores: DataFrame, top_n: int) -> DataFrame:
    """Return each customer's `top_n` rows by `score`, with their `sort_position`.

    Ties are broken by ascending product id.
    """
    score_window = Window.partitionBy("customerid").orderBy(
        F.desc("score"), "productid"
    )
    return top_n_per_group(scores, score_window, top_n)


def _score_in_blocks(
    purchases: DataFrame, vote_lists: DataFrame, top_n: int
) -> DataFrame:
    max_list_size = vote_lists.agg(F.max(F.size("votes"))).first()[0] or 1
    num_blocks = estimate_task_count(
        purchases.sparkSession, purchases.count() * max_list_size, VOTES_PER_BLOCK
    )
    block_purchases = purchases.withColumn(
        "block", F.pmod(F.hash("customerid"), F.lit(num_blocks))
    )
    block_votes = (
        block_purchases.groupBy("productid")
        .agg(F.collect_set("block").alias("blocks"))
        .join(vote_lists, "productid")
        .selectExpr("productid AS voter", "others", "votes", "explode(blocks) AS block")
    )
    grouped_purchases, grouped_votes = (
        df.repartitionById(num_blocks, "block").groupBy("block")
        for df in (block_purchases, block_votes)
    )
    return grouped_purchases.cogroup(grouped_votes).applyInArrow(
        lambda left, right: _score_block(left, right, top_n),
        "customerid long, productid long, score long",
    )


def _score_block(purchases: pa.Table, vote_lists: pa.Table, top_n: int) -> pa.Table:
    """Compute a block's `top_n` scores per customer, in chunks that never split a customer."""
    purchases = purchases.sort_by("customerid")
    customer_ids = purchases["customerid"].to_numpy()
    list_indices = pc.index_in(
        purchases["productid"], vote_lists["voter"]
    ).combine_chunks()
    candidates, votes = (
        vote_lists[name].combine_chunks() for name in ("others", "votes")
    )
    chunk_starts = np.unique(
        np.searchsorted(customer_ids, customer_ids[::_PURCHASES_PER_CHUNK])
    )
    top_scores = []
    for chunk in map(slice, chunk_starts, [*chunk_starts[1:], len(customer_ids)]):
        chunk_candidates = candidates.take(list_indices[chunk])
        vote_customer_ids = customer_ids[chunk][
            pc.list_parent_indices(chunk_candidates).to_numpy()
        ]
        vote_columns = [
            vote_customer_ids,
            chunk_candidates.flatten(),
            votes.take(list_indices[chunk]).flatten(),
        ]
        vote_totals = (
            pa.table(vote_columns, [*_PURCHASE_KEY, "vote"])
            .group_by(_PURCHASE_KEY, use_threads=False)
            .aggregate([("vote", "sum")])
            .join(
                purchases[chunk],
                _PURCHASE_KEY,
                join_type="left anti",
                use_threads=False,
            )
        )
        customer, product, score = (
            vote_totals[name].to_numpy() for name in [*_PURCHASE_KEY, "vote_sum"]
        )
        sort_indices = np.lexsort((product, -score, customer))
        rank = np.arange(len(sort_indices)) - np.searchsorted(
            customer[sort_indices], customer[sort_indices]
        )
        top_scores.append(vote_totals.take(sort_indices[rank < top_n]))
    return pa.concat_tables(top_scores).rename_columns({"vote_sum": "score"})
