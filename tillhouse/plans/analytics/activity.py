"""Change log analytics: delivery lead times, price change impact and cart conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import MICROS_PER_HOUR, epoch_micros
from tillhouse.functions.money import sale_price
from tillhouse.operators import changes, pricing
from tillhouse.operators.joins import isolate_skew_join, union_by_name
from tillhouse.operators.ordered import numbered, total, with_running_aggregates
from tillhouse.schema import CHANGES
from tillhouse.shop import Shop
from tillhouse.sources.readers import read_log
from tillhouse.sources.scratch import materialize


def _get_inserted_rows(change_log: DataFrame, table: str) -> DataFrame:
    return (
        changes.get_change_feed(change_log, table)
        .filter("op = 'INSERT'")
        .select("seq", "ts", "new.*")
    )


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours from order creation to first delivery, by order date and payment method.

    The median is exact. It is computed from a distributed ranking, because Spark's built-in
    `median` buffers all values of a group, such as a peak sales day, in a single task.
    """
    change_log = read_log(spark, data_dir, CHANGES)
    group_cols = ["order_date", "payment_method"]
    start_event = F.struct(
        F.col("seq").alias("start_seq"),
        epoch_micros("ts").alias("started"),
        *group_cols,
    )
    order_starts = materialize(
        _get_inserted_rows(change_log, "orders")
        .groupBy("orderid")
        .agg(F.min(start_event).alias("start"))
        .select("orderid", "start.*")
    )
    deliveries = (
        changes.get_change_feed(change_log, "orders")
        .filter(changes.is_delivery())
        .select("old.orderid", "seq", "ts")
        .join(order_starts, "orderid")
        .filter("seq > start_seq")
    )
    lead_hours = F.min_by(
        (epoch_micros("ts") - F.col("started")) / MICROS_PER_HOUR, "seq"
    ).alias("hours")
    lead_times = (
        isolate_skew_join(deliveries).groupBy("orderid", *group_cols).agg(lead_hours)
    )

    ranked = numbered(lead_times, "place", ["hours", "orderid"], by=group_cols)
    group_stats = ranked.groupBy(group_cols).agg(
        F.count("*").alias("delivered"), F.max("hours").alias("max_hours")
    )
    is_median_row = "place IN ((delivered + 1) div 2, delivered div 2 + 1)"
    lead_time_stats = (
        isolate_skew_join(
            ranked.join(isolate_skew_join(group_stats), group_cols).filter(
                is_median_row
            )
        )
        .groupBy(*group_cols, "delivered", "max_hours")
        .agg(F.avg("hours").alias("median_hours"))
    )
    return (
        order_starts.groupBy(group_cols)
        .agg(F.count("*").alias("orders_started"))
        .join(lead_time_stats, group_cols, "left")
        .withColumn("orders_delivered", F.coalesce("delivered", F.lit(0)))
        .select(
            *group_cols,
            "orders_started",
            "orders_delivered",
            "median_hours",
            "max_hours",
        )
    )


def price_change_impact(
    spark: SparkSession, data_dir: str, hours: int = 72
) -> DataFrame:
    """Compare the units ordered in the `hours` before and after each price change.

    Both values are differences of the product's running total, sampled at three timestamps. This
    keeps the cost linear even for a high-volume product with frequent price changes.
    """
    change_log = read_log(spark, data_dir, CHANGES)
    price_change_cols = ["seq", "productid", "old_price", "new_price"]
    sample_points = (
        changes.get_change_feed(change_log, "products")
        .filter(pricing.is_repricing())
        .select(
            "seq",
            "ts",
            "new.productid",
            sale_price("old.original_price", "old.discount").alias("old_price"),
            sale_price("new.original_price", "new.discount").alias("new_price"),
        )
        .distinct()
        .withColumn("side", F.explode(F.lit([-1, 0, 1])))
        .withColumn("ts", F.col("ts") + F.make_dt_interval(hours=F.col("side") * hours))
    )
    sales = (
        _get_inserted_rows(change_log, "orderlines")
        .select("seq", "ts", "productid", "quantity")
        .distinct()
    )
    timeline = union_by_name([sample_points.withColumn("quantity", F.lit(0)), sales])
    samples_first_order = ["ts", F.col("side").isNull(), "seq"]
    return (
        with_running_aggregates(
            timeline, ["productid"], samples_first_order, sold=total(F.col("quantity"))
        )
        .dropna(subset="side")
        .groupBy(price_change_cols)
        .pivot("side", [-1, 0, 1])
        .max("sold")
        .toDF(*price_change_cols, "earlier", "now", "later")
        .selectExpr(
            *price_change_cols,
            "now - earlier AS units_before",
            "later - now AS units_after",
        )
    )


def cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's add-to-cart conversion rate over a 24-hour window.

    The window spans two calendar days, so only the last purchase on the first day and the first
    purchase on the second matter. This avoids joining cart events to individual purchases.
    """
    change_log = read_log(spark, data_dir, CHANGES)
    snapshot_orders = Shop.open(spark, data_dir).orders.select("orderid", "customerid")
    inserted_orders = (
        _get_inserted_rows(change_log, "orders")
        .groupBy("orderid")
        .agg(F.min_by("customerid", "seq"))
    )
    order_customers = snapshot_orders.union(
        inserted_orders.join(snapshot_orders, "orderid", "left_anti")
    )

    join_keys = ["customerid", "productid", "day"]
    is_same_day = F.to_date("ts") == F.col("day")
    purchases = (
        _get_inserted_rows(change_log, "orderlines")
        .join(order_customers, "orderid")
        .withColumn("day", F.explode(F.array(F.to_date("ts"), F.to_date("ts") - 1)))
        .groupBy(join_keys)
        .agg(
            F.max(F.when(is_same_day, F.col("ts"))).alias("last_that_day"),
            F.min(F.when(~is_same_day, F.col("ts"))).alias("first_next_day"),
        )
    )
    is_converted = F.expr(
        "last_that_day >= ts OR first_next_day <= ts + INTERVAL 24 HOURS"
    )
    return (
        _get_inserted_rows(change_log, "cartlines")
        .select("seq", "ts", "customerid", "productid", F.to_date("ts").alias("day"))
        .distinct()
        .join(isolate_skew_join(purchases), join_keys, "left")
        .groupBy("productid")
        .agg(F.count("*").alias("adds"), F.count_if(is_converted).alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("adds"))
    )
