"""Product analytics: ratings, stock shortfalls and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import baskets
from tillhouse.operators.derive import with_totals
from tillhouse.operators.joins import isolate_skew_join
from tillhouse.shop import Shop

POOR_RATING = 2


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reviews per product: mean rating, poor ratings, media and verified purchases."""
    shop = Shop.open(spark, data_dir)
    review_stats = (
        shop.table("feedback", "purchased_date")
        .groupBy("productid")
        .agg(
            F.count("*").alias("reviews"),
            F.avg("rate").alias("mean_rate"),
            F.count_if(F.col("rate") <= POOR_RATING).alias("poor_reviews"),
            F.count(F.coalesce("media1", "media2")).alias("with_media"),
            F.count("purchased_date").alias("verified"),
            F.count_if(F.col("feedback_date") < F.col("purchased_date")).alias(
                "before_purchase"
            ),
        )
    )
    summary = with_totals(
        shop.products.select("productid"), review_stats, ["productid"]
    )
    return summary.withColumn(
        "mean_rate", F.when(F.col("reviews") > 0, F.col("mean_rate"))
    )


def cart_stock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose cart demand exceeds stock, with the sales value of the shortfall."""
    shop = Shop.open(spark, data_dir)
    return (
        shop.cartlines.groupBy("productid")
        .agg(F.count("*").alias("carts"), F.sum("quantity").alias("cart_units"))
        .join(shop.stocked_products.dropna(subset="stock"), "productid")
        .withColumn("short_units", F.expr("cart_units - greatest(stock, 0)"))
        .filter("short_units > 0")
        .withColumn("short_value", F.col("short_units") * F.col("product_price"))
        .select(
            "productid", "stock", "carts", "cart_units", "short_units", "short_value"
        )
    )


def bought_together(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequently co-purchased products for each product.

    `confidence` is the fraction of the product's orders that contain the other product. `lift` is
    `confidence` divided by the fraction of all orders that contain the other product.
    """
    order_lines = Shop.open(spark, data_dir).orderlines
    other_support = baskets.compute_support(order_lines).toDF(
        "other_productid", "other_support"
    )
    base_rate = (
        F.col("other_support") / order_lines.agg(F.count_distinct("orderid")).scalar()
    )
    return (
        baskets.top_co_purchased_products(order_lines, top_n)
        .join(isolate_skew_join(other_support), "other_productid")
        .withColumn("confidence", F.col("shared_orders") / F.col("support"))
        .withColumn("lift", F.col("confidence") / base_rate)
        .select(
            "productid",
            "sort_position",
            "other_productid",
            "shared_orders",
            "confidence",
            "lift",
        )
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 20
) -> DataFrame:
    """Find frequent itemsets of any size in orders, as candidates for product bundles."""
    itemsets = baskets.find_frequent_itemsets(
        Shop.open(spark, data_dir).orderlines, min_baskets
    )
    return itemsets.select(
        F.array_join(F.col("products").cast("array<string>"), ",").alias("product_set"),
        F.size("products").alias("set_size"),
        "baskets",
    )
