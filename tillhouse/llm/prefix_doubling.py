"""Rank suffixes by distributed prefix doubling, discarding those that have become unique.

This is a depth-limited version of the suffix array construction of Manber and Myers (SODA 1990),
with the discarding technique of Dementiev et al. ("Better external memory suffix array
construction", JEA 2008).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import isolate_skew_join, union_by_name
from tillhouse.sources.scratch import distilled, materialize

_RANK_PAIR_COLUMNS = ["rank", "next_rank", "offset"]
_MAX_PASSES = 32


def find_tied_suffixes(symbols: DataFrame) -> DataFrame:
    """Return the `doc`, `position` and `rank` of suffixes that are still tied at their depth.

    Suffixes with equal ranks share a prefix of that depth. Each pass pairs a suffix's rank with the
    rank one span ahead, then sorts and re-ranks the pairs, doubling the span. A suffix is excluded
    from later passes once its rank is unique or the span reaches its depth.

    Args:
        symbols: a DataFrame of `doc`, `position`, `symbol` and `depth` that is cheap to rescan.
            `depth` is the length of the shortest prefix that satisfies some predicate, or null if
            none does. The predicate must depend only on the prefix's symbols and must also hold for
            every string that contains the prefix.
    """
    spark = symbols.sparkSession
    duplicate_symbols = (
        symbols.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    tied = symbols.join(isolate_skew_join(duplicate_symbols), "symbol", "left_semi")
    ranked = distilled(spark, lambda: tied.withColumnRenamed("symbol", "rank"))
    finished = []
    for pass_number in count():
        span = 1 << pass_number
        finished.append(ranked.filter(F.col("depth") <= span))
        if ranked.filter(F.col("depth") > span).isEmpty():
            return union_by_name(finished).select("doc", "position", "rank")
        ranked = distilled(
            spark,
            lambda: _rerank_pairs(materialize(_pair_ranks(ranked, span)), pass_number),
        )


def _pair_ranks(ranked: DataFrame, span: int) -> DataFrame:
    """Pair each suffix's rank with the rank of the suffix up to `span` positions ahead.

    On a suffix's final pass, the two spans may overlap so that they end exactly at its depth. If
    the partner suffix has been discarded, this suffix is also unique and the inner join drops it.
    """
    offset = F.least(F.lit(span), F.col("depth") - span)
    next_ranks = ranked.selectExpr("doc", "position AS partner", "rank AS next_rank")
    return (
        ranked.filter(offset > 0)
        .withColumn("partner", F.col("position") + offset)
        .join(next_ranks, ["doc", "partner"])
        .select("doc", "position", "depth", "rank", "next_rank", offset.alias("offset"))
    )


def _rerank_pairs(pairs: DataFrame, pass_number: int) -> DataFrame:
    """Assign new ranks to tied rank pairs and drop the unique ones.

    Equal pairs are aggregated before sorting, so a passage found in every text sorts as one row.
    """
    tied = (
        pairs.groupBy(*_RANK_PAIR_COLUMNS)
        .count()
        .filter("count > 1")
        .orderBy(*_RANK_PAIR_COLUMNS)
    )
    rank = F.monotonically_increasing_id() * _MAX_PASSES + pass_number
    ranks = tied.select(*_RANK_PAIR_COLUMNS, rank.alias("new_rank"))
    return pairs.join(ranks, _RANK_PAIR_COLUMNS).selectExpr(
        "doc", "position", "depth", "new_rank AS rank"
    )
