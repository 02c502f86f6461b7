"""Market basket analysis. A basket is the set of lines in one order.

Pair generation is quadratic in basket size, and a wholesale order may contain much of the
catalogue, so only small baskets generate all pairs. For a large basket, each operator prunes pairs
that provably cannot introduce a result, then adds the basket to the counts of pairs found
elsewhere. The remaining pairs come from a tiled join, which spreads one order across many tasks.
All counts are exact, regardless of the small-basket threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    isolate_skew_join,
    union_by_name,
    tiled_join,
    with_match_flag,
)
from tillhouse.operators.ordered import top_n_per_group, total, with_running_aggregates
from tillhouse.operators.tuning import repartition_for_compute, estimate_task_count
from tillhouse.sources.scratch import materialize, materialize_all

SMALL_BASKET_THRESHOLD = 32

# Target number of pairs per task, small enough to count and rank in memory.
PAIRS_PER_TASK = 1_000_000

# Maximum baskets a product is pruned from. Pruning less generates more pairs but remains exact.
_MAX_WITHHELD_PRODUCTS = 256

_LINE_KEY = ["orderid", "productid"]
_ITEMSET_KEY = ["stem", "productid"]


def top_co_purchased_products(
    lines: DataFrame, top_n: int, small: int = SMALL_BASKET_THRESHOLD
) -> DataFrame:
    """Return each product's `top_n` most co-purchased products, breaking ties by lowest ID.

    Products in a large basket that also share all larger baskets are equivalent with respect to
    those baskets, so the basket only needs to contribute the lowest few IDs as candidates. The
    largest basket thus yields a handful of candidates, the next at most twice as many, and so on.

    Pairs are shuffled once, mostly as arrays, to the task that both counts and ranks them. Pairs of
    skewed products are salted by the other product's ID.

    Returns `productid`, `sort_position`, `other_productid`, `shared_orders`, and `support`: the
    number of baskets that contain the product.
    """
    lines = lines.select(_LINE_KEY)
    sizes, support = materialize_all(_basket_sizes(lines), compute_support(lines))
    large_baskets = materialize(sizes.filter(F.col("size") > small))
    large_basket_lines = materialize(
        _with_offered_flag(lines.join(large_baskets, "orderid"), top_n + 1)
    )
    skewed_products = materialize(
        _find_skewed_products(support, large_basket_lines, small)
    )
    cooccurrences = _small_basket_pairs(
        _to_items(lines.join(large_baskets, "orderid", "left_anti"), skewed_products)
    ).union(_large_basket_pairs(_to_items(large_basket_lines, skewed_products)))

    num_partitions = estimate_task_count(
        lines.sparkSession,
        _count_pairs(sizes, large_basket_lines, small),
        PAIRS_PER_TASK,
    )
    pair_counts = (
        cooccurrences.repartition(num_partitions, "productid", "part")
        .selectExpr(
            "productid", "part", "both_withheld", "explode(others) AS other_productid"
        )
        .filter("other_productid != productid")
        .groupBy("productid", "part", "other_productid")
        .agg(F.expr("count(*) + max(both_withheld) AS shared_orders"))
    )
    rank_window = Window.orderBy(F.desc("shared_orders"), "other_productid")
    partial_top_n = top_n_per_group(
        pair_counts, rank_window.partitionBy("productid", "part"), top_n
    )
    return (
        top_n_per_group(
            partial_top_n.drop("sort_position"),
            rank_window.partitionBy("productid"),
            top_n,
        )
        .join(support, "productid")
        .select(
            "productid", "sort_position", "other_productid", "shared_orders", "support"
        )
    )


def find_frequent_itemsets(
    lines: DataFrame, min_support: int, small: int = SMALL_BASKET_THRESHOLD
) -> DataFrame:
    """Find itemsets of two or more `products` (sorted arrays) in at least `min_support` baskets.

    Each iteration extends only the occurrences of frequent itemsets by one product (Zaki, "Scalable
    algorithms for association mining", TKDE 2000). Products are added in ascending order of
    support, so popular products come last and cause little fan-out. An itemset is represented by
    its prefix (`stem`) and its last `productid`.
    """
    partial_counts, occurrences = _generate_candidate_pairs(
        lines.select(_LINE_KEY), min_support, small
    )
    frequent_by_level = []
    while True:
        itemset_counts = partial_counts.groupBy(_ITEMSET_KEY).agg(
            F.sum("baskets").alias("baskets")
        )
        frequent = materialize(itemset_counts.filter(F.col("baskets") >= min_support))
        frequent_by_level.append(frequent)

        # Each next-level candidate is the union of two frequent itemsets with the same prefix.
        shared_prefixes = frequent.groupBy("stem").count().filter("count > 1")
        if shared_prefixes.isEmpty():
            products = F.sort_array(F.array_append("stem", F.col("productid")))
            return union_by_name(frequent_by_level).select(
                products.alias("products"), "baskets"
            )
        extendable = frequent.join(shared_prefixes, "stem", "left_semi")
        parents = materialize(occurrences.join(extendable, _ITEMSET_KEY, "left_semi"))
        occurrences = _extend_itemsets(parents, parents, ["orderid", "stem"])
        partial_counts = occurrences.withColumn("baskets", F.lit(1))


def compute_support(lines: DataFrame) -> DataFrame:
    """Count the baskets that contain each product, as `support`."""
    return lines.groupBy("productid").agg(F.count("*").alias("support"))


def _basket_sizes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("orderid").agg(F.count("*").alias("size"))


def _large_baskets(lines: DataFrame, small: int) -> DataFrame:
    return _basket_sizes(lines).filter(F.col("size") > small)


def _count_pairs(sizes: DataFrame, large_basket_lines: DataFrame, small: int) -> int:
    """Count the pairs that will be generated, including both orderings."""
    small_basket_counts = sizes.filter(F.col("size") <= small).selectExpr(
        "size * size AS pairs"
    )
    large_basket_counts = large_basket_lines.groupBy("orderid").agg(
        F.expr("count_if(offered) * (count(*) + count_if(NOT offered)) AS pairs")
    )
    return (
        small_basket_counts.union(large_basket_counts.select("pairs"))
        .agg(F.sum("pairs"))
        .first()[0]
        or 0
    )


def _find_skewed_products(
    support: DataFrame, large_basket_lines: DataFrame, small: int
) -> DataFrame:
    """Find products pruned from baskets (`withheld`) or needing multiple salt buckets (`parts`)."""
    large_basket_stats = large_basket_lines.groupBy("productid").agg(
        F.expr("sort_array(collect_list(if(offered, NULL, orderid))) AS withheld"),
        F.sum("size").alias("size"),
    )
    max_pairs = F.col("support") * small + F.coalesce("size", F.lit(0))
    return (
        support.join(large_basket_stats, "productid", "left")
        .select(
            "productid", "withheld", F.ceil(max_pairs / PAIRS_PER_TASK).alias("parts")
        )
        .filter("parts > 1 OR array_size(withheld) > 0")
    )


def _to_items(lines: DataFrame, skewed_products: DataFrame) -> DataFrame:
    """Replace `productid` with an `item` struct of `productid`, `parts` and `withheld`."""
    defaults = {"parts": F.lit(1), "withheld": F.array()}
    return (
        lines.join(skewed_products, "productid", "left")
        .withColumns(
            {name: F.coalesce(name, value) for name, value in defaults.items()}
        )
        .withColumn("item", F.struct("productid", *defaults))
        .drop("productid", *defaults)
    )


def _small_basket_pairs(items: DataFrame) -> DataFrame:
    """Generate product co-occurrences for baskets that are known to be small.

    Each product gets one row holding the whole basket, unless its pairs may differ in `part` or
    `both_withheld`, in which case it gets one row per pair.
    """
    withheld_sql = "flatten(basket.withheld)"
    pairs = (
        repartition_for_compute(items, "orderid")
        .groupBy("orderid")
        .agg(F.collect_list("item").alias("basket"))
        .filter("size(basket) > 1")
        .selectExpr(
            "basket",
            f"size(array_distinct({withheld_sql})) = size({withheld_sql}) AS alike",
        )
        .selectExpr("*", "explode(basket) AS item")
        .selectExpr(
            "*", "explode_outer(if(alike AND item.parts = 1, NULL, basket)) AS other"
        )
    )
    return _to_cooccurrences(
        pairs, "if(other IS NULL, basket.productid, array(other.productid))"
    )


def _large_basket_pairs(items: DataFrame) -> DataFrame:
    """Generate both orderings of each pair in a basket with at least one `offered` product."""
    candidates = items.filter("offered").selectExpr("orderid", "item AS offer")
    pairs = (
        tiled_join(items, candidates, ["orderid"])
        .filter("NOT offered OR item.productid < offer.productid")
        .selectExpr("stack(2, item, offer, offer, item) AS (item, other)")
    )
    return _to_cooccurrences(pairs, "array(other.productid)")


def _to_cooccurrences(pairs: DataFrame, others_sql: str) -> DataFrame:
    """Project pairs to `productid`, the salt bucket `part`, `both_withheld` and `others`.

    `both_withheld` is the number of baskets from which both products were pruned.
    """
    return pairs.selectExpr(
        "item.productid AS productid",
        "pmod(xxhash64(other.productid), item.parts) AS part",
        "coalesce(array_size(array_intersect(item.withheld, other.withheld)), 0) AS both_withheld",
        f"{others_sql} AS others",
    )


def _with_offered_flag(lines: DataFrame, num_candidates: int) -> DataFrame:
    """Flag candidates as `offered`: per basket, the lowest IDs that share all larger baskets."""
    # A running sum of 64-bit hashes fingerprints each product's set of baskets, largest first.
    fingerprinted = with_running_aggregates(
        lines,
        ["productid"],
        [-F.col("size"), "orderid"],
        baskets=total(F.xxhash64("orderid").cast("decimal(28,0)")),
        depth=total(F.lit(1)),
    )
    id_window = Window.partitionBy("orderid", "baskets").orderBy("productid")
    flagged = with_match_flag(
        fingerprinted,
        top_n_per_group(fingerprinted, id_window, num_candidates).select(_LINE_KEY),
        "offered",
    )
    return flagged.selectExpr(
        *_LINE_KEY, "size", f"offered OR depth > {_MAX_WITHHELD_PRODUCTS} AS offered"
    )


def _generate_candidate_pairs(
    lines: DataFrame, min_support: int, small: int
) -> tuple[DataFrame, DataFrame]:
    """Return partial counts of candidate frequent pairs and a superset of their occurrences.

    A frequent pair cannot occur only in the `min_support - 1` largest baskets of its rarer product.
    Those baskets are therefore deferred, then probed for candidates found in its other baskets.
    """
    large_baskets, support = materialize_all(
        _large_baskets(lines, small),
        compute_support(lines).filter(F.col("support") >= min_support),
    )
    items = lines.join(support, "productid")
    large_basket_lines = materialize(items.join(large_baskets, "orderid"))
    size_window = Window.partitionBy("productid").orderBy(F.desc("size"), "orderid")
    deferred_lines = materialize(
        top_n_per_group(large_basket_lines, size_window, min_support - 1).select(
            _LINE_KEY
        )
    )

    singletons = repartition_for_compute(
        items.join(deferred_lines, _LINE_KEY, "left_anti"), *_LINE_KEY
    )
    pairs = _extend_itemsets(
        singletons.withColumn("stem", F.array().cast("array<bigint>")),
        items,
        ["orderid"],
    )
    deferred_prefixes = deferred_lines.select(
        "orderid", F.array("productid").alias("stem")
    )
    candidates = materialize(
        pairs.groupBy(_ITEMSET_KEY)
        .agg(F.count("*").alias("baskets"))
        .join(
            isolate_skew_join(deferred_prefixes.groupBy("stem").count()), "stem", "left"
        )
        .filter(F.col("baskets") + F.coalesce("count", F.lit(0)) >= min_support)
    )
    deferred_pairs = (
        candidates.join(deferred_prefixes, "stem")
        .join(large_basket_lines, _LINE_KEY)
        .select(pairs.columns)
    )
    return union_by_name(
        [candidates, deferred_pairs.withColumn("baskets", F.lit(1))]
    ), pairs.union(deferred_pairs)


def _extend_itemsets(
    itemsets: DataFrame, extensions: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Extend each itemset occurrence with every more frequent product matching on `join_keys`."""
    prefixes = itemsets.withColumnsRenamed(
        {"productid": "last", "support": "last_support"}
    )
    return (
        tiled_join(prefixes, extensions, join_keys)
        .filter("support > last_support OR support = last_support AND productid > last")
        .selectExpr(
            "orderid", "concat(stem, array(last)) AS stem", "productid", "support"
        )
    )
