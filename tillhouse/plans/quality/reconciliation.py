"""Reconcile aggregates maintained from the change log against the final tables.

Incremental aggregates rely on each change's row images. They drift from a full recomputation when
a change is lost or a rule is path-dependent; these jobs report where and by how much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import line_value
from tillhouse.operators import changes, pricing
from tillhouse.operators.changes import IMAGE_SPECS
from tillhouse.operators.derive import get_priced_lines
from tillhouse.operators.joins import union_by_name, with_match_flag
from tillhouse.operators.movements import signed_value, sum_deltas
from tillhouse.schema import CHANGES, DELIVERED
from tillhouse.shop import Shop
from tillhouse.sources.readers import read_log
from tillhouse.sources.scratch import materialize, materialize_all
from tillhouse.sources.store import DELETED


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose running total differs from the total recomputed at current prices.

    A running total values each line change at the price in effect at the time, but lines store no
    price. Both repricings and lost changes therefore cause drift.
    """
    shop = Shop.open(spark, data_dir)
    log = read_log(spark, data_dir, CHANGES)
    line_feed, repricings = materialize_all(
        changes.get_change_feed(log, "orderlines").distinct(),
        pricing.get_repricings(changes.get_change_feed(log, "products")).distinct(),
    )
    prices, latest_writes = materialize_all(
        shop.products.selectExpr("productid", "product_price AS opening_price")
        .join(pricing.latest_prices(repricings), "productid", "left")
        .withColumn("product_price", F.coalesce("product_price", "opening_price")),
        changes.last_writes(line_feed, "orderlines"),
    )

    snapshot_lines = with_match_flag(
        shop.orderlines, latest_writes.select("orderid", "productid"), "overwritten"
    )
    priced_changes = pricing.price_signed_lines(
        changes.to_signed_rows(line_feed).drop("ts"), shop.products, repricings
    )
    upserted_lines = get_priced_lines(latest_writes.filter(~F.col(DELETED)), prices)
    contributions = [
        snapshot_lines.join(prices, "productid").select(
            "orderid",
            (F.col("quantity") * F.col("opening_price")).alias("running"),
            F.when(~F.col("overwritten"), line_value()).alias("worth"),
        ),
        priced_changes.select("orderid", signed_value().alias("running")),
        upserted_lines.select("orderid", line_value().alias("worth")),
    ]
    return (
        union_by_name(contributions)
        .fillna(0, ["running", "worth"])
        .groupBy("orderid")
        .agg(
            F.sum("running").alias("running_price"),
            F.sum("worth").alias("recomputed_price"),
        )
        .withColumn("drift", F.col("running_price") - F.col("recomputed_price"))
        .filter("drift <> 0")
    )


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose delivery credit count does not match their final status.

    A credit is applied on every transition to `delivered` and never reversed, so this reports
    orders that were delivered twice, returned or inserted as delivered.
    """
    feed = changes.get_change_feed(read_log(spark, data_dir, CHANGES), "orders")
    events = feed.select(
        "seq",
        F.coalesce("new.orderid", "old.orderid").alias("orderid"),
        "new.order_status",
        changes.is_delivery().alias("credited"),
    ).distinct()
    change_summary = events.groupBy("orderid").agg(
        F.count_if("credited").alias("new_credits"),
        F.max_by("order_status", "seq").alias("last_status"),
    )
    return (
        Shop.open(spark, data_dir)
        .orders.join(change_summary, "orderid", "full")
        .selectExpr(
            "orderid",
            "IF(new_credits IS NULL, order_status, last_status) AS final_status",
            f"bigint(order_status <=> '{DELIVERED}') + coalesce(new_credits, 0) AS credits",
        )
        .withColumn(
            "credits_due", F.col("final_status").eqNullSafe(DELIVERED).cast("bigint")
        )
        .filter("credits <> credits_due")
    )


def reconcile_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose running units sold differ from the units on their final order lines.

    `drift` is the amount by which running units sold are overstated and running stock understated.
    """
    shop = Shop.open(spark, data_dir)
    log = read_log(spark, data_dir, CHANGES)
    deltas = _logged_and_actual_deltas(
        shop, log, "orderlines", "productid", amount="quantity"
    )
    return _compute_drift(shop.stocked_products, deltas, "productid", "total_sale")


def reconcile_cart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose running cart count differs from their final number of cart lines."""
    shop = Shop.open(spark, data_dir)
    log = read_log(spark, data_dir, CHANGES)
    deltas = _logged_and_actual_deltas(shop, log, "cartlines", "customerid", amount="1")
    return _compute_drift(
        shop.table("customers", "cart_count"), deltas, "customerid", "cart_count"
    )


def _logged_and_actual_deltas(
    shop: Shop, log: DataFrame, table: str, key: str, amount: str
) -> DataFrame:
    """Return the logged and actual net change in a table's sum of `amount` per key."""
    feed = materialize(changes.get_change_feed(log, table).distinct())
    latest_writes = materialize(changes.last_writes(feed, table))
    overwritten = shop.table(table).join(
        latest_writes, list(IMAGE_SPECS[table].key), "left_semi"
    )
    contributions = [
        changes.to_signed_rows(feed).selectExpr(
            key, f"sign * {amount} AS claimed", "0L AS actual"
        ),
        overwritten.selectExpr(key, "0L AS claimed", f"-1L * {amount} AS actual"),
        latest_writes.filter(~F.col(DELETED)).selectExpr(
            key, "0L AS claimed", f"{amount} AS actual"
        ),
    ]
    return sum_deltas(
        union_by_name(contributions), [key], claimed="claimed", actual="actual"
    )


def _compute_drift(
    parents: DataFrame, deltas: DataFrame, key: str, aggregate_column: str
) -> DataFrame:
    return parents.join(deltas.filter("claimed <> actual"), key).selectExpr(
        key,
        f"{aggregate_column} + claimed AS running_{aggregate_column}",
        f"{aggregate_column} + actual AS recomputed_{aggregate_column}",
        "claimed - actual AS drift",
    )
