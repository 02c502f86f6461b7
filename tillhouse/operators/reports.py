"""The shop's standard reports, parameterized by category, manufacturer or period.

Names are matched exactly, including case and whitespace, and every category or product with a
matching name is included. Ranked reports have a 1-based `sort_position`, with ties broken by
product id.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordered import numbered
from tillhouse.shop import Shop
from tillhouse.sources.scratch import materialize

LISTING_COLUMNS = (
    "productid",
    "product_name",
    "product_price",
    "original_price",
    "manufacturer",
    "total_sale",
)
SUMMARY_COLUMNS = ("productid", "product_name", "product_price", "total_sale", "stock")


def _products_with_stock(shop: Shop, products: DataFrame) -> DataFrame:
    """Add sales and stock to the given products, aggregating only their order lines."""
    lines = shop.orderlines.join(products, "productid", "left_semi")
    return shop.replacing(products=products, orderlines=lines).stocked_products


def _products_in_category(
    shop: Shop, category: str, condition: Column | str = "true"
) -> DataFrame:
    categories = shop.categories.filter(F.col("category_name") == category)
    return _products_with_stock(
        shop,
        shop.products.filter(condition).join(categories, "categoryid", "left_semi"),
    )


def _rank_products(products: DataFrame, sort_key: Column) -> DataFrame:
    return numbered(products, "sort_position", [sort_key, "productid"])


def _to_decimal_inches(size: Decimal | float) -> Decimal:
    """Convert a screen size to a decimal, since floats cannot represent sizes like 15.6 exactly."""
    return Decimal(str(size))


def products_by_spec(
    shop: Shop,
    category: str,
    max_price: int,
    display_size: Decimal | float,
    memory: int,
) -> DataFrame:
    """Return a category's products up to `max_price` with exactly this screen size and memory."""
    within_budget = F.col("product_price") <= max_price
    matches_spec = (F.col("display_size") == _to_decimal_inches(display_size)) & (
        F.col("memory") == memory
    )
    return _products_in_category(shop, category, within_budget & matches_spec).select(
        *LISTING_COLUMNS
    )


def category_sales_ranking(shop: Shop, category: str) -> DataFrame:
    """Rank all products in a category by units sold, descending."""
    return _rank_products(
        _products_in_category(shop, category).select(*LISTING_COLUMNS),
        F.desc_nulls_first("total_sale"),
    )


def product_reviews(shop: Shop, product_name: str) -> DataFrame:
    """Return known customers' reviews of the products with this name."""
    product_ids = shop.products.filter(F.col("product_name") == product_name).select(
        "productid"
    )
    filtered_shop = shop.replacing(
        feedback=shop.feedback.join(product_ids, "productid", "left_semi"),
        orderlines=shop.orderlines.join(product_ids, "productid", "left_semi"),
    )
    return (
        filtered_shop.table("feedback", "purchased_date")
        .join(shop.customers, "customerid")
        .select(
            "customerid",
            "productid",
            F.concat("first_name", F.lit(" "), "last_name").alias("fullname"),
            F.concat(F.col("rate").cast("string"), F.lit("*")).alias("rate"),
            "comments",
            "feedback_date",
            "media1",
            "media2",
            "purchased_date",
        )
    )


def category_list(shop: Shop) -> DataFrame:
    """Return every category name, including empty categories and duplicate names."""
    return shop.categories.select("category_name")


def cheapest_by_manufacturer(shop: Shop, manufacturer: str) -> DataFrame:
    """Return a manufacturer's products with the lowest sale price, including ties."""
    matches_manufacturer = F.col("manufacturer") == manufacturer
    min_price = (
        shop.products.filter(matches_manufacturer).agg(F.min("product_price")).scalar()
    )
    cheapest = shop.products.filter(
        matches_manufacturer & (F.col("product_price") == min_price)
    )
    return _products_with_stock(shop, cheapest).select(*SUMMARY_COLUMNS)


def category_by_price(shop: Shop, category: str) -> DataFrame:
    """Rank all products in a category by price, ascending with nulls last."""
    return _rank_products(
        _products_in_category(shop, category).select(*LISTING_COLUMNS),
        F.asc_nulls_last("product_price"),
    )


def products_by_name_and_size(
    shop: Shop, keyword: str, min_size: Decimal | float
) -> DataFrame:
    """Return products with `keyword` in their name (ignoring case) and a screen over `min_size`."""
    matches_keyword = F.contains(F.lower("product_name"), F.lower(F.lit(keyword)))
    exceeds_min_size = F.col("display_size") > _to_decimal_inches(min_size)
    return _products_with_stock(
        shop, shop.products.filter(matches_keyword & exceeds_min_size)
    ).select(*SUMMARY_COLUMNS)


def category_sales_with_stock(
    shop: Shop, category: str, ascending: bool = True
) -> DataFrame:
    """Return a category's products with their stock, ranked by units sold (default ascending)."""
    sort_key = (
        F.asc_nulls_last("total_sale")
        if ascending
        else F.desc_nulls_first("total_sale")
    )
    return _rank_products(
        _products_in_category(shop, category).select(*LISTING_COLUMNS, "stock"),
        sort_key,
    )


def sold_out_products(shop: Shop, include_oversold: bool = False) -> DataFrame:
    """Return products with zero stock, plus those with negative stock if `include_oversold`."""
    is_sold_out = F.col("stock") <= 0 if include_oversold else F.col("stock") == 0
    return shop.stocked_products.filter(is_sold_out).select(*LISTING_COLUMNS, "stock")


def largest_order(
    shop: Shop, start: date, end: date, scope: Literal["global", "window"] = "global"
) -> DataFrame:
    """Return the orders from `start` to `end`, inclusive, that tie for the maximum value.

    The `global` scope uses the all-time maximum, so most periods return no orders. The `window`
    scope uses the maximum within the period.
    """
    if scope not in ("global", "window"):
        raise ValueError(f"scope must be 'global' or 'window', not {scope!r}")
    in_period = F.col("order_date").between(start, end)
    orders = shop.totalled_orders
    candidates = orders if scope == "global" else orders.filter(in_period)
    # Spark also applies a rank limit before the shuffle, so each task shuffles only its top rows.
    daily_window = Window.partitionBy("order_date").orderBy(F.desc("order_price"))
    daily_top_orders = materialize(
        candidates.withColumn("rank", F.rank().over(daily_window)).filter("rank = 1")
    )
    max_price = daily_top_orders.agg(F.max("order_price")).scalar()
    return daily_top_orders.filter(
        in_period & (F.col("order_price") == max_price)
    ).drop("rank")
