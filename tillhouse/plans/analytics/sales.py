"""Monthly sales analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.operators.derive import is_delivered
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.shop import Shop

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def _with_order_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_month", month_start("order_date"))


def largest_order_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-value order in each month, including ties."""
    # Spark also applies the rank limit before the shuffle, so tasks shuffle only top-ranked rows.
    price_desc_window = Window.partitionBy("order_month").orderBy(F.desc("order_price"))
    return (
        _with_order_month(Shop.open(spark, data_dir).totalled_orders)
        .withColumn("rank", F.rank().over(price_desc_window))
        .filter("rank = 1")
        .select("order_month", "orderid", "customerid", "order_price", "order_count")
    )


def top_sellers_per_month(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by units sold for each month and category."""
    shop = Shop.open(spark, data_dir)
    units_desc_window = Window.partitionBy("order_month", "categoryid").orderBy(
        F.desc("units"), "productid"
    )
    monthly_sales = (
        shop.orderlines.join(_with_order_month(shop.orders), "orderid")
        .groupBy("order_month", "productid")
        .agg(F.sum("quantity").alias("units"))
        .join(shop.products, "productid")
    )
    return top_n_per_group(monthly_sales, units_desc_window, top_n).select(
        "order_month",
        "categoryid",
        "sort_position",
        "productid",
        "product_name",
        "units",
    )


def monthly_category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, discounts and gross margin for delivered orders by month and category."""
    shop = Shop.open(spark, data_dir)
    measures = {
        "orders_delivered": "count(DISTINCT orderid)",
        "units": "sum(quantity)",
        "revenue": "sum(quantity * product_price)",
        "discount_given": "sum(quantity * (original_price - product_price))",
        "margin": "sum(quantity * (product_price - import_price))",
        "units_below_cost": "sum(IF(product_price < import_price, quantity, 0))",
    }
    return (
        shop.orderlines.join(shop.products, "productid")
        .join(_with_order_month(shop.orders.filter(is_delivered())), "orderid")
        .groupBy("order_month", "categoryid")
        .agg(*[F.expr(sql).alias(name) for name, sql in measures.items()])
        .join(shop.categories, "categoryid", "left")
        .select("order_month", "categoryid", "category_name", *measures)
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyer counts for each category.

    Each month has one HyperLogLog sketch per category, and cumulative counts come from a running
    union of the sketches, so order lines are scanned once and customer ids are never shuffled.
    """
    shop = Shop.open(spark, data_dir)
    cumulative_window = Window.partitionBy("categoryid").orderBy("order_month")
    return (
        shop.orderlines.join(shop.products, "productid")
        .join(_with_order_month(shop.orders.dropna(subset="customerid")), "orderid")
        .groupBy("categoryid", "order_month")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customerid", SKETCH_PRECISION).alias("sketch"),
        )
        .select(
            "categoryid",
            "order_month",
            "line_count",
            F.hll_sketch_estimate("sketch").alias("buyers"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("buyers_to_date"),
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value by month and payment method."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "order_price", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        _with_order_month(Shop.open(spark, data_dir).totalled_orders)
        .groupBy("order_month", "payment_method")
        .agg(F.count("*").alias("n_orders"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}": F.col("quantiles")[i] for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )
