"""Resolve conflicts between all-or-nothing multi-key claims, prioritizing the lowest claimant ID."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.constraints import find_duplicate_keys
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import isolate_skew_join, union_by_name
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.sources.scratch import materialize

# An iteration resolves at least this many claimants per component, tracked in 64-bit bitset words.
QUEUE_LENGTH = 960

# Leaving more than this fraction of claims pending after an iteration signals long conflict chains.
_SLOW_PASS_RATIO = 0.75


def find_losing_claimants(
    claims: DataFrame, claimant_col: str, key: list[str]
) -> DataFrame:
    """Return the claimants rejected by greedy, all-or-nothing key allocation in ascending ID order.

    In each iteration, a claimant with the lowest ID on all its keys wins, and those conflicting
    with it lose. Both are removed and the rest are re-evaluated. This converges in a few iterations
    unless conflicts form long dependency chains. In that case, claimants are grouped into connected
    components, and each iteration also resolves a batch of the lowest IDs in every component.

    Args:
        claims: Distinct rows of a 64-bit `claimant_col` and the `key` columns, without nulls.
    """
    conflicts = claims.join(
        isolate_skew_join(find_duplicate_keys(claims, key)), key, "left_semi"
    )
    pending = materialize(conflicts.select(F.col(claimant_col).alias("node"), *key))
    losers = [pending.select("node").limit(0)]
    components = None
    previous_count = math.inf
    while pending_count := pending.count():
        min_per_key = pending.groupBy(key).agg(F.min("node").alias("lowest"))
        edges = pending.join(isolate_skew_join(min_per_key), key)
        if components is None and pending_count > previous_count * _SLOW_PASS_RATIO:
            components = materialize(
                connected_components(edges.selectExpr("node a", "lowest b"))
            )
        min_per_node = edges.groupBy("node").agg(F.min("lowest").alias("lowest"))
        winners = min_per_node.filter("node = lowest").select("node")
        if components is not None:
            winners = winners.union(_find_chain_winners(pending, components, key))

        winners = materialize(winners)
        allocated = pending.join(winners, "node", "left_semi").withColumnRenamed(
            "node", "holder"
        )
        resolved = materialize(
            pending.join(allocated, key)
            .selectExpr("node", "node = holder AS won")
            .distinct()
        )
        losers.append(resolved.filter("NOT won").select("node"))
        pending = materialize(pending.join(resolved, "node", "left_anti"))
        previous_count = pending_count
    return union_by_name(losers).toDF(claimant_col)


def _find_chain_winners(
    pending: DataFrame, components: DataFrame, key: list[str]
) -> DataFrame:
    """Find winners among each component's lowest IDs, whose outcomes depend only on each other."""
    priority_window = Window.partitionBy("component").orderBy("node")
    candidates = top_n_per_group(
        components.join(pending, "node", "left_semi"), priority_window, QUEUE_LENGTH
    )
    indexed_claims = materialize(
        pending.join(candidates, "node").selectExpr(
            *("component", "node", *key),
            "int(sort_position div 64) AS word",
            "shiftleft(1L, sort_position % 64) AS bit",
        )
    )
    key_bitmasks = indexed_claims.groupBy(*key, F.col("word").alias("rival_word")).agg(
        F.bit_or("bit").alias("rival_bits")
    )
    node_columns = ["node", "word", "bit"]
    queues = (
        indexed_claims.join(isolate_skew_join(key_bitmasks), key)
        .groupBy("component", *node_columns, "rival_word")
        .agg(F.bit_or("rival_bits").alias("rival_bits"))
        .groupBy("component", *node_columns)
        .agg(F.collect_list(F.struct("rival_word", "rival_bits")).alias("rivals"))
        .groupBy("component")
        .agg(
            F.sort_array(F.collect_list(F.struct(*node_columns, "rivals"))).alias(
                "queue"
            )
        )
    )
    winner_bitset_sql = f"""aggregate(queue, array_repeat(0L, {QUEUE_LENGTH // 64 + 1}), (won, next) -> IF(
        exists(next.rivals, rival -> (won[rival.rival_word] & rival.rival_bits) <> 0),
        won,
        transform(won, (bits, word) -> IF(word = next.word, bits | next.bit, bits))
    ))"""
    resolved = queues.selectExpr(f"{winner_bitset_sql} AS won", "queue").selectExpr(
        "won", "inline(queue)"
    )
    return resolved.filter("(won[word] & bit) <> 0").select("node")
