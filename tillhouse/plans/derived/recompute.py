"""Recompute each derived column from the full source tables, ignoring any stored value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.shop import Shop


def _open_shop_without_derived(spark: SparkSession, data_dir: str) -> Shop:
    return Shop.open(spark, data_dir).without_derived()


def derive_product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every product's sale price from its list price and discount."""
    products = _open_shop_without_derived(spark, data_dir).products
    return products.select("productid", "original_price", "discount", "product_price")


def derive_sales_and_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every product's units sold and remaining stock from all order lines."""
    return _open_shop_without_derived(spark, data_dir).stocked_products.select(
        "productid", "total_sale", "stock"
    )


def derive_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every order's line count and total value at current catalogue prices."""
    orders = _open_shop_without_derived(spark, data_dir).totalled_orders
    return orders.select("orderid", "order_price", "order_count")


def derive_cart_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in every customer's cart."""
    customers = _open_shop_without_derived(spark, data_dir).table(
        "customers", "cart_count"
    )
    return customers.select("customerid", "cart_count")


def derive_total_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every customer's total spend on delivered orders."""
    customers = _open_shop_without_derived(spark, data_dir).table(
        "customers", "total_paid"
    )
    return customers.select("customerid", "total_paid")
