"""Apply a bulk edit to a stored shop, independently of the change log's sequence numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.base import apply_deltas_to_stored_rows
from tillhouse.incremental.books import PriceTracker
from tillhouse.incremental.figures import build_aggregate_writes, compute_line_deltas
from tillhouse.operators import changes, movements, pricing
from tillhouse.schema import ORDERLINES, ORDERS, PRODUCTS, Table
from tillhouse.shop import Shop
from tillhouse.sources.store import Store, Upsert, Write


def build_edit_writes(
    shop: Shop, store: Store, table: Table, feed: DataFrame, with_before: bool = False
) -> list[Write]:
    """Build writes for the edited rows and their dependent stored aggregates, at current prices.

    The edit is treated as preceding any logged change not yet applied to the store.

    Args:
        feed: Complete stored rows as `old`, each at most once, with their `new` row or null.
        with_before: See `build_aggregate_writes`.
    """
    old = feed.select("old.*")
    new = feed.filter("new IS NOT NULL").select("new.*")
    signed_rows = old.selectExpr("*", "-1L AS sign").union(
        new.selectExpr("*", "1L AS sign")
    )
    deltas = compute_line_deltas(shop, table, signed_rows)
    writes = [Upsert.superseding(table.name, old, new, table.key)]
    if table is ORDERS and "order_price" in old.columns:
        deliveries = feed.withColumn("op", F.lit("UPDATE")).filter(
            changes.is_delivery()
        )
        credits = deliveries.select("old.customerid", "new.order_price")
        deltas["customers"] = movements.sum_deltas(
            credits, ["customerid"], total_paid="order_price"
        )
    elif table is ORDERLINES and "absent_orders" in store:
        orphan_totals = apply_deltas_to_stored_rows(
            store, "absent_orders", deltas["orders"], ORDERS.key
        )
        writes.append(Upsert("absent_orders", orphan_totals, ORDERS.key))
    elif table is PRODUCTS and "price_steps" in store:
        repriced_products = feed.filter(pricing.is_repricing()).select("new.*")
        writes.append(PriceTracker(store, "products").amended(repriced_products))
    return [*writes, *build_aggregate_writes(store, deltas, with_before)]


def rebase_edit_feed(stored: DataFrame, table: Table, feed: DataFrame) -> DataFrame:
    """Rebase a bulk edit's change feed onto the currently stored rows, for `build_edit_writes`."""
    latest_images = feed.groupBy(
        *[F.col("old")[name].alias(name) for name in table.key]
    ).agg(F.max_by("new", "seq").alias("logged"))
    image_columns = changes.IMAGE_SPECS[table.name].columns
    values = [
        F.col(f"logged.{name}" if name in image_columns else name)
        for name in stored.columns
    ]
    return stored.join(latest_images, list(table.key)).select(
        F.struct(*stored.columns).alias("old"),
        F.when(F.col("logged").isNotNull(), F.struct(*values)).alias("new"),
    )
