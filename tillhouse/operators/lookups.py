"""The shop's four lookup queries, each handling a batch of arguments in one join.

Arguments are passed as a single-column DataFrame of distinct values. `register_sql_functions`
exposes the same lookups as SQL table functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import patterns
from tillhouse.functions.money import line_value
from tillhouse.operators.joins import fits_broadcast, isolate_skew_join
from tillhouse.operators.ordered import numbered
from tillhouse.operators.reports import LISTING_COLUMNS
from tillhouse.operators.tuning import repartition_for_compute
from tillhouse.shop import Shop
from tillhouse.sources.scratch import materialize

SEARCH_COLUMNS = ("product_name", "product_price", "discount", "original_price")
HISTORY_COLUMNS = (
    "orderid",
    "order_date",
    "order_count",
    "order_price",
    "order_status",
    "payment_method",
)
DETAIL_COLUMNS = ("product_name", "quantity", "product_price", "subtotal_price")

# An n-gram can repeat within a name; match only its first occurrence to avoid duplicate rows.
_FIRST_OCCURRENCE_SQL = "instr(lower_name, {fragment}) = fragment_start"


def _name_ngrams(shop: Shop) -> DataFrame:
    """Explode each lowercased product name into n-grams, the join keys for keyword search."""
    last_start_sql = "IF(size = 0, 1, char_length(lower_name) - size + 1)"
    return (
        repartition_for_compute(
            shop.products.select("productid", *SEARCH_COLUMNS), "productid"
        )
        .withColumn("lower_name", F.lower("product_name"))
        .withColumn("size", F.explode(F.lit(list(patterns.FRAGMENT_LENGTHS))))
        .filter("size <= char_length(lower_name)")
        .withColumn("fragment_start", F.expr(f"explode(sequence(1, {last_start_sql}))"))
        .withColumn("fragment", F.expr("substring(lower_name, fragment_start, size)"))
    )


def _partial_order_totals(shop: Shop) -> DataFrame:
    """Return orders with their `username`, as rows of partial totals that sum to the order totals.

    Aggregation is left to the caller so that a username filter can be applied first.
    """
    orders = shop.customers.select("customerid", "username").join(
        shop.orders, "customerid"
    )
    if "order_price" in orders.columns:
        return orders
    prices = shop.products.selectExpr("productid", "product_price", "1L AS order_count")
    return (
        orders.join(shop.orderlines, "orderid", "left")
        .join(prices, "productid", "left")
        .withColumn("order_price", F.nvl2("order_count", line_value(), F.lit(0)))
        .fillna({"order_count": 0})
    )


def _detailed_lines(shop: Shop) -> DataFrame:
    lines = shop.orderlines.join(shop.products, "productid")
    return lines.withColumn("subtotal_price", line_value()).select(
        "orderid", "productid", *DETAIL_COLUMNS
    )


def _listing_by_category(shop: Shop) -> DataFrame:
    listings = shop.stocked_products.join(shop.categories, "categoryid")
    return listings.select("category_name", *LISTING_COLUMNS)


def search_products(shop: Shop, keywords: DataFrame) -> DataFrame:
    """Return the products that match each `keyword`; see `functions.patterns` for the syntax.

    To avoid a cross join, each keyword is joined to product names on one of its n-grams, and only
    those candidates are checked against the full pattern.
    """
    search_terms = keywords.selectExpr(
        "keyword",
        "lower(keyword) AS lower_keyword",
        f"{patterns.regex_sql('keyword')} AS regex",
        f"{patterns.fragment_sql('keyword')} AS wanted",
    )
    match_sql = patterns.matches_sql("lower_name", "lower_keyword", "regex")
    join_condition = f"fragment = wanted AND {_FIRST_OCCURRENCE_SQL.format(fragment='wanted')} AND {match_sql}"
    # Spark estimates the n-grams to be as small as the products table, so force the join strategy.
    search_terms = (
        F.broadcast(search_terms)
        if fits_broadcast(search_terms)
        else search_terms.hint("merge")
    )
    matches = _name_ngrams(shop).join(search_terms, F.expr(join_condition))
    return matches.select("keyword", "productid", *SEARCH_COLUMNS)


def purchase_history(shop: Shop, usernames: DataFrame) -> DataFrame:
    """Return all orders for each `username`, regardless of status, ranked newest first."""
    customers = shop.customers.join(usernames, "username", "left_semi")
    orders = shop.orders.join(customers.select("customerid", "username"), "customerid")
    if "order_price" not in orders.columns:
        orders = materialize(orders)
        lines = shop.orderlines.join(orders, "orderid", "left_semi")
        orders = shop.replacing(orders=orders, orderlines=lines).totalled_orders
    orders = orders.select("username", *HISTORY_COLUMNS)
    sort_order = [F.desc_nulls_first("order_date"), "orderid"]
    return numbered(orders, "sort_position", sort_order, by=["username"])


def order_detail(shop: Shop, order_ids: DataFrame) -> DataFrame:
    """Return the lines of each `orderid` at current prices, since lines store no price."""
    return _detailed_lines(shop).join(
        isolate_skew_join(order_ids), "orderid", "left_semi"
    )


def best_sellers(
    shop: Shop, category_names: DataFrame, top_n: int | None = None
) -> DataFrame:
    """Return the products in each `category_name`, ranked by units sold in descending order."""
    listings = _listing_by_category(shop).join(
        category_names, "category_name", "left_semi"
    )
    sort_order = [F.desc_nulls_first("total_sale"), "productid"]
    ranked = numbered(listings, "sort_position", sort_order, by=["category_name"])
    return ranked if top_n is None else ranked.filter(F.col("sort_position") <= top_n)


def register_sql_functions(spark: SparkSession, shop: Shop) -> None:
    """Register `search`, `purchase_history`, `detail_order` and `bestseller` as table functions.

    They are SQL functions, so the optimizer inlines them. A `LATERAL` call with arguments from
    another table becomes an equi-join, not one query per row. Registering another shop in the same
    session replaces them.
    """
    ngram_sql = patterns.fragment_sql("argument")
    match_sql = patterns.matches_sql(
        "lower_name", "lower(argument)", patterns.regex_sql("argument")
    )
    search_predicate = f"fragment = {ngram_sql} AND {_FIRST_OCCURRENCE_SQL.format(fragment='fragment')} AND {match_sql}"
    strict_sum_sql = "IF(count({0}) = count(*), sum({0}), NULL) AS {0}"
    total_cols = ("order_price", "order_count")
    function_specs = (
        # Spark estimates the n-grams to be as small as the products table and would broadcast them.
        (
            "search",
            "STRING",
            lambda shop: _name_ngrams(shop).hint("merge"),
            SEARCH_COLUMNS,
            search_predicate,
        ),
        (
            "purchase_history",
            "STRING",
            _partial_order_totals,
            [
                strict_sum_sql.format(name) if name in total_cols else name
                for name in HISTORY_COLUMNS
            ],
            # Spark would pull a plain comparison with a lateral argument above the aggregation.
            "binary(username) = binary(argument) GROUP BY ALL "
            "ORDER BY order_date DESC NULLS FIRST, orderid",
        ),
        (
            "detail_order",
            "BIGINT",
            _detailed_lines,
            DETAIL_COLUMNS,
            "orderid = argument",
        ),
        (
            "bestseller",
            "STRING",
            _listing_by_category,
            LISTING_COLUMNS[1:],
            "category_name = argument ORDER BY total_sale DESC NULLS FIRST, productid",
        ),
    )
    for name, argument_type, build_relation, columns, filter_sql in function_specs:
        view_name = f"tillhouse_{name}_rows"
        build_relation(shop).createOrReplaceTempView(view_name)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(argument {argument_type}) RETURNS TABLE "
            f"RETURN SELECT {', '.join(columns)} FROM {view_name} WHERE {filter_sql}"
        )
