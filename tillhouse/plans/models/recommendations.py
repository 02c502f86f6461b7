"""Recommend products based on co-purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.baskets import top_co_purchased_products
from tillhouse.operators.derive import with_totals
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.ordered import numbered
from tillhouse.operators.voting import top_n_by_score, top_voted_products
from tillhouse.shop import Shop
from tillhouse.sources.scratch import materialize, materialize_all

# Smooths co-purchase rates, as if each product had this many extra orders with no co-purchases.
PRIOR_ORDERS = 10

_PURCHASE_KEY = ["customerid", "productid"]
_RANKS_PER_ROW = 10_000


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2023, 5, 1),
    top_n: int = 10,
    companions: int = 15,
) -> DataFrame:
    """Recommend products that each customer has not ordered, based on orders before `cutoff`.

    Each purchased product votes for its top `companions` co-purchased products, weighted by the
    fraction of its orders that contain them (Deshpande and Karypis, "Item-based top-N
    recommendation algorithms", TOIS 2004). Large orders are not truncated, and no customer is
    scored against the whole catalogue. Popular products fill any remaining slots.
    """
    shop = Shop.open(spark, data_dir)
    valid_orders = shop.orders.join(shop.customers, "customerid", "left_semi")
    lines = materialize(
        shop.orderlines.join(shop.products, "productid", "left_semi")
        .join(valid_orders.filter(F.col("order_date") < cutoff), "orderid")
        .select("orderid", *_PURCHASE_KEY)
    )
    # Scale votes to integer millionths so that sums are order-independent and ties are stable.
    vote_expr = f"shared_orders * 1000000 div (support + {PRIOR_ORDERS}) AS vote"
    purchases, votes = materialize_all(
        lines.select(_PURCHASE_KEY).distinct(),
        top_co_purchased_products(lines, companions).selectExpr(
            "productid", "other_productid", vote_expr
        ),
    )
    candidates = materialize(top_voted_products(purchases, votes, top_n))
    ranked = top_n_by_score(
        candidates.unionByName(_popularity_fallback(purchases, candidates, top_n)),
        top_n,
    )
    return ranked.select("customerid", "sort_position", "productid")


def _popularity_fallback(
    purchases: DataFrame, candidates: DataFrame, top_n: int
) -> DataFrame:
    """Return popular products, scored below any vote, for customers short of `top_n` candidates.

    Scanning the popularity ranking to a depth of the customer's purchased product count plus
    `top_n` yields enough new products whenever enough exist.
    """
    buyer_counts = purchases.groupBy("productid").count()
    popularity = numbered(buyer_counts, "rank", [F.desc("count"), "productid"])
    scan_depths = purchases.groupBy("customerid").agg(
        (F.count("*") + top_n).alias("depth")
    )
    candidate_counts = with_totals(
        scan_depths, candidates.groupBy("customerid").count(), ["customerid"]
    )
    fallback_customers = materialize(candidate_counts.filter(F.col("count") < top_n))
    excluded = prefilter_by_keys(
        purchases.union(candidates.select(_PURCHASE_KEY)),
        fallback_customers,
        ["customerid"],
    )
    # Generate ranks in chunks so that a reseller does not produce one oversized array.
    chunk_starts_expr = f"explode(sequence(1, depth, {_RANKS_PER_ROW})) AS start"
    ranks_expr = (
        f"explode(sequence(start, least(depth, start + {_RANKS_PER_ROW - 1}))) AS rank"
    )
    return (
        fallback_customers.selectExpr("customerid", "depth", chunk_starts_expr)
        .repartition("customerid", "start")
        .selectExpr("customerid", ranks_expr)
        .join(popularity, "rank")
        .select(*_PURCHASE_KEY, (-F.col("rank")).alias("score"))
        .join(excluded, _PURCHASE_KEY, "left_anti")
    )
