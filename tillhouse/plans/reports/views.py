"""Expose the shop's seven tables, including derived columns, as Spark SQL views."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import TABLES
from tillhouse.shop import Shop

ACCOUNT_OVERVIEW_SQL = """
WITH open_orders AS (
    SELECT customerid, sum(order_price) AS open_value, sum(order_count) AS open_lines
    FROM orders
    WHERE order_status IS DISTINCT FROM 'delivered'
    GROUP BY customerid
),
carts AS (
    SELECT customerid, sum(quantity * product_price) AS cart_value
    FROM cartlines JOIN products USING (productid)
    WHERE stock > 0
    GROUP BY customerid
),
breadth AS (
    SELECT customerid, count(DISTINCT category_name) AS categories_ordered
    FROM products
    JOIN categories USING (categoryid)
    JOIN orderlines USING (productid)
    JOIN orders USING (orderid)
    GROUP BY customerid
),
reviews AS (
    SELECT customerid, max(purchased_date) AS last_reviewed_purchase
    FROM feedback
    GROUP BY customerid
)
SELECT
    customerid,
    cart_count,
    total_paid,
    coalesce(open_value, 0) AS open_value,
    coalesce(open_lines, 0) AS open_lines,
    coalesce(cart_value, 0) AS cart_value,
    coalesce(categories_ordered, 0) AS categories_ordered,
    last_reviewed_purchase
FROM customers
LEFT JOIN open_orders USING (customerid)
LEFT JOIN carts USING (customerid)
LEFT JOIN breadth USING (customerid)
LEFT JOIN reviews USING (customerid)
"""

# Temp views are session-scoped, so other threads must not replace them until a query is analyzed.
_REGISTRATION_LOCK = Lock()


def register_views(shop: Shop) -> None:
    """Register each table as a temp view, replacing any existing view of the same name.

    Derived columns that are not stored are computed at query time.
    """
    for name in TABLES:
        shop.complete(name).createOrReplaceTempView(name)


def sql_shop_views(
    spark: SparkSession, data_dir: str, query: str = ACCOUNT_OVERVIEW_SQL
) -> DataFrame:
    """Register the seven tables as views and run a query, by default an account overview."""
    with _REGISTRATION_LOCK:
        register_views(Shop.open(spark, data_dir))
        return spark.sql(query)
