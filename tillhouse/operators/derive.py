"""Recompute the shop's eight derived columns from full tables.

Child rows are aggregated before the join to their parents, so a hot product or customer key
produces only one row per task. A parent without children gets 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import line_value, sale_price, strict_sum
from tillhouse.operators.joins import make_key_prefilter, isolate_skew_join
from tillhouse.schema import DELIVERED, FEEDBACK


def is_delivered(status_col: str = "order_status") -> Column:
    return F.col(status_col) == DELIVERED


def with_totals(parents: DataFrame, totals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left-join `totals` to `parents`, filling in zeros for unmatched parents."""
    total_cols = [name for name in totals.columns if name not in key]
    joined = parents.drop(*total_cols).join(
        totals.withColumn("_found", F.lit(True)), [*key], "left"
    )
    filled_cols = {
        name: F.when(F.col("_found"), F.col(name)).otherwise(0) for name in total_cols
    }
    return joined.withColumns(filled_cols).select(
        *dict.fromkeys([*parents.columns, *total_cols])
    )


def with_sale_price(products: DataFrame) -> DataFrame:
    """Set `product_price`, overwriting any supplied value."""
    return products.withColumn("product_price", sale_price())


def with_sales_and_stock(products: DataFrame, orderlines: DataFrame) -> DataFrame:
    """Set `total_sale` (units across all order lines, regardless of order status) and `stock`.

    Stock is not clamped at zero: an oversold product goes negative.
    """
    units_sold = orderlines.groupBy("productid").agg(
        F.sum("quantity").alias("total_sale")
    )
    stock = F.col("opening_stock") - F.col("total_sale")
    return with_totals(products, units_sold, ["productid"]).withColumn("stock", stock)


def get_priced_lines(orderlines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join order lines to products to add `product_price`, since lines store no price."""
    return orderlines.join(products.select("productid", "product_price"), "productid")


def compute_order_totals(orderlines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute `order_price` and `order_count` (lines, not units) for each order id with lines."""
    return (
        get_priced_lines(orderlines, products)
        .groupBy("orderid")
        .agg(
            strict_sum(line_value()).alias("order_price"),
            F.count("*").alias("order_count"),
        )
    )


def with_order_totals(
    orders: DataFrame, orderlines: DataFrame, products: DataFrame
) -> DataFrame:
    """Set `order_price` and `order_count` using the prices in `products`."""
    return with_totals(orders, compute_order_totals(orderlines, products), ["orderid"])


def with_cart_count(customers: DataFrame, cartlines: DataFrame) -> DataFrame:
    """Set `cart_count` to the number of cart lines, not units."""
    counts = cartlines.groupBy("customerid").agg(F.count("*").alias("cart_count"))
    return with_totals(customers, counts, ["customerid"])


def with_total_paid(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Set `total_paid` to the sum of `order_price` over delivered orders, each counted once."""
    paid_totals = (
        orders.filter(is_delivered())
        .groupBy("customerid")
        .agg(strict_sum("order_price").alias("total_paid"))
    )
    return with_totals(customers, paid_totals, ["customerid"])


def get_first_purchases(
    orders: DataFrame, orderlines: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Return the earliest delivered order date per customer and product as `purchased_date`.

    Args:
        keys: the customer-product pairs to look up. Other pairs may be omitted from the result.
    """
    prefilter = (
        make_key_prefilter(keys.select(*FEEDBACK.key))
        if keys is not None
        else lambda df, _: df
    )
    delivered = prefilter(
        orders.filter(is_delivered()).dropna(subset="customerid"), ["customerid"]
    )
    purchases = prefilter(orderlines, ["productid"]).join(delivered, "orderid")
    earliest_date = F.min("order_date").alias("purchased_date")
    return prefilter(purchases, FEEDBACK.key).groupBy(*FEEDBACK.key).agg(earliest_date)


def join_first_purchases(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Set `purchased_date` from `get_first_purchases` output, overwriting any supplied value."""
    reviews = reviews.drop("purchased_date")
    dated_reviews = reviews.join(
        isolate_skew_join(purchases), list(FEEDBACK.key), "left"
    )
    return dated_reviews.select(*reviews.columns, "purchased_date")


def with_purchased_date(
    reviews: DataFrame, orders: DataFrame, orderlines: DataFrame
) -> DataFrame:
    """Set `purchased_date` to the date of the author's first delivered order of the product.

    It is null if there is no such order, which causes the review to fail validation.
    """
    return join_first_purchases(
        reviews, get_first_purchases(orders, orderlines, reviews)
    )
