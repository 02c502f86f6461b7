"""Point-in-time prices and order values from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sale_price
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ordered import (
    previous_non_null,
    total,
    with_running_aggregates,
)


def is_repricing() -> Column:
    """Return a predicate for product changes that modify the discount or original price."""
    return F.expr(
        "old.discount <> new.discount OR old.original_price <> new.original_price"
    )


def get_repricings(products_feed: DataFrame) -> DataFrame:
    """Return each repricing's `seq`, `productid`, new values and resulting `product_price`."""
    return (
        products_feed.filter(is_repricing())
        .select("seq", "new.productid", "new.discount", "new.original_price")
        .withColumn("product_price", sale_price())
    )


def latest_prices(repricings: DataFrame) -> DataFrame:
    """Return the latest `product_price` for each repriced product."""
    return repricings.groupBy("productid").agg(
        F.max_by("product_price", "seq").alias("product_price")
    )


def with_prices_as_of(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the product price as of each line's `seq`, dropping lines with no price record.

    Lines and prices are sorted into one timeline per product rather than joined, so a best seller
    with many prices does not cause a join explosion.

    Args:
        prices: `productid`, `seq` and `product_price`. A null `seq` marks the initial price.
    """
    price_events = prices.select(
        "productid", "seq", F.struct("product_price").alias("_listed")
    )
    return (
        with_running_aggregates(
            union_by_name([lines, price_events]),
            ["productid"],
            ["seq"],
            _price=previous_non_null(F.col("_listed")),
        )
        .filter("_listed IS NULL AND _price IS NOT NULL")
        .select(*lines.columns, "_price.product_price")
    )


def price_signed_lines(
    lines: DataFrame, products: DataFrame, repricings: DataFrame
) -> DataFrame:
    """Return the signed lines of known products, each with the `product_price` as of its `seq`."""
    initial_prices = products.select("productid", "product_price")
    price_changes = repricings.select("seq", *initial_prices.columns).join(
        initial_prices, "productid", "left_semi"
    )
    sold_initial_prices = initial_prices.join(
        lines.select("productid").distinct(), "productid", "left_semi"
    )
    return with_prices_as_of(lines, union_by_name([price_changes, sold_initial_prices]))


def credits(deliveries: DataFrame, amounts: DataFrame) -> DataFrame:
    """Add a `credit` to each delivery: the order value at the time of delivery.

    Args:
        amounts: each `amount` added to an `orderid` at a `seq` (null for initial amounts).
    """
    delivery_events = deliveries.selectExpr("*", "0L AS amount", "true AS _is_delivery")
    timeline = union_by_name(
        [delivery_events, amounts.select("orderid", "seq", "amount")]
    )
    amount = F.col("amount")
    running_totals = {
        "worth": total(amount),
        "unknown": total(amount.isNull().cast("int")),
    }
    return (
        with_running_aggregates(timeline, ["orderid"], ["seq"], **running_totals)
        .filter("_is_delivery")
        .selectExpr(*deliveries.columns, "IF(unknown = 0, worth, NULL) AS credit")
    )
