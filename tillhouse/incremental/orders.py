"""Maintain order totals and the orders table from line, price and order changes.

Lines may be logged before their order is inserted or after it is deleted, so totals are tracked
by order ID even when no matching order currently exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.base import Maintainer, apply_deltas_to_stored_rows
from tillhouse.incremental.books import PriceTracker, VersionTracker
from tillhouse.operators import changes, derive, movements
from tillhouse.operators.joins import broadcast_if_small, union_by_name
from tillhouse.parallel import run_concurrently
from tillhouse.schema import ORDERS
from tillhouse.shop import Shop
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import DELETED, Append, Replace, Store, Upsert, Write

HEADER_COLUMNS = ("customerid", "order_date", "order_status", "payment_method")
TOTAL_COLUMNS = ("order_price", "order_count")


def absent_orders(shop: Shop) -> Replace:
    """Build the write that initializes totals for order IDs with lines but no matching order."""
    orphan_lines = shop.orderlines.join(shop.orders, "orderid", "left_anti")
    return Replace(
        "absent_orders", derive.compute_order_totals(orphan_lines, shop.products)
    )


def build_order_writes(
    store: Store, headers: DataFrame, amounts: DataFrame
) -> list[Write]:
    """Build header and total upserts for `orders` and `absent_orders`, moving IDs between them."""
    header_changes = headers.select(
        "orderid", F.struct(*HEADER_COLUMNS, DELETED).alias("logged")
    )
    deltas = _sum_order_deltas(amounts).select(
        "orderid", F.struct(*TOTAL_COLUMNS).alias("net")
    )
    order_ids = union_by_name([headers, amounts]).select("orderid")

    def read_as_struct(table: str, alias: str) -> DataFrame:
        rows = store.read(table, order_ids)
        return rows.select("orderid", F.struct("*").alias(alias))

    def build_total_expr(name: str) -> str:
        terms = [
            f"IF({part} IS NULL, 0, {part}.{name})"
            for part in ("present", "absent", "net")
        ]
        return f"{' + '.join(terms)} AS {name}"

    updated = materialize(
        header_changes.join(deltas, "orderid", "full")
        .join(read_as_struct("orders", "present"), "orderid", "left")
        .join(read_as_struct("absent_orders", "absent"), "orderid", "left")
        .selectExpr(
            "orderid",
            *[
                f"IF(logged IS NULL, present.{name}, logged.{name}) AS {name}"
                for name in HEADER_COLUMNS
            ],
            *map(build_total_expr, TOTAL_COLUMNS),
            f"coalesce(logged.{DELETED}, present IS NULL) AS {DELETED}",
            "absent IS NOT NULL AS was_absent",
        )
    )
    orphan_totals = updated.filter(f"{DELETED} OR was_absent").withColumn(
        DELETED, ~F.col(DELETED)
    )
    return [
        Upsert("orders", updated.drop("was_absent"), ORDERS.key),
        Upsert(
            "absent_orders",
            orphan_totals.select("orderid", *TOTAL_COLUMNS, DELETED),
            ORDERS.key,
        ),
    ]


def _sum_order_deltas(amounts: DataFrame) -> DataFrame:
    return movements.sum_deltas(
        amounts, ORDERS.key, order_price="amount", order_count="lines"
    )


def _build_initial_prices_write(shop: Shop) -> Replace:
    prices = shop.products.select("productid", "product_price")
    return Replace("opening_prices", prices, ranged_by="productid")


def _compute_line_amounts(
    store: Store, log: DataFrame
) -> tuple[DataFrame, list[Write]]:
    tracker = PriceTracker(store, "opening_prices")
    return tracker.take_in(
        changes.get_change_feed(log, "orderlines"),
        changes.get_change_feed(log, "products"),
    )


class FixedPriceTotalsMaintainer(Maintainer):
    """Maintains each order's value and line count, using snapshot prices for all lines.

    An ID with no order in the snapshot appears in the result after its first line change.
    """

    def opening(self) -> list[Write]:
        totals = derive.compute_order_totals(self.shop.orderlines, self.shop.products)
        snapshot_orders = self.shop.orders.selectExpr("orderid", "true AS listed")
        all_totals = totals.join(snapshot_orders, "orderid", "full").selectExpr(
            "orderid",
            *[
                f"IF(order_count IS NULL, 0, {name}) AS {name}"
                for name in TOTAL_COLUMNS
            ],
            "listed",
        )
        return [
            Replace("order_totals", all_totals, ranged_by="orderid"),
            _build_initial_prices_write(self.shop),
        ]

    def relevant(self, rows: DataFrame) -> DataFrame:
        return changes.get_change_feed(rows, "orderlines")

    def update(self, batch: DataFrame) -> list[Write]:
        lines = changes.to_signed_rows(batch)
        prices = self.store.read(
            "opening_prices", broadcast_if_small(lines.select("productid"))
        )
        return [
            self._moved_by(
                movements.compute_order_deltas(derive.get_priced_lines(lines, prices))
            )
        ]

    def result(self) -> DataFrame:
        return self.store.read("order_totals").filter("listed").drop("listed")

    def _moved_by(self, deltas: DataFrame) -> Upsert:
        updated = apply_deltas_to_stored_rows(
            self.store, "order_totals", deltas, ORDERS.key, open_new=True
        )
        return Upsert(
            "order_totals", updated.withColumn("listed", F.lit(True)), ORDERS.key
        )


class RepricedTotalsMaintainer(FixedPriceTotalsMaintainer):
    """Maintains each order's value and line count, using the price as of each line change."""

    def opening(self) -> list[Write]:
        return [*super().opening(), *PriceTracker.TABLES]

    def relevant(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("table_name").isin("orderlines", "products"))

    def update(self, batch: DataFrame) -> list[Write]:
        amounts, price_writes = _compute_line_amounts(self.store, batch)
        return [self._moved_by(_sum_order_deltas(amounts)), *price_writes]


class LiveOrdersMaintainer(Maintainer):
    """Maintains the orders table and its totals, using the price as of each line change."""

    def opening(self) -> list[Write]:
        return [
            Replace("orders", self.shop.totalled_orders, ranged_by="orderid"),
            absent_orders(self.shop),
            _build_initial_prices_write(self.shop),
            *PriceTracker.TABLES,
            *VersionTracker.TABLES,
        ]

    def relevant(self, rows: DataFrame) -> DataFrame:
        return rows.filter(
            (F.col("table_name") != "cartlines") | changes.is_malformed()
        )

    def update(self, batch: DataFrame) -> list[Write]:
        (amounts, price_writes), (latest_changes, version_writes) = run_concurrently(
            self.store.spark,
            lambda: _compute_line_amounts(self.store, batch),
            lambda: VersionTracker(self.store).take_in(
                {"orders": changes.get_change_feed(batch, "orders")}
            ),
        )
        return [
            *build_order_writes(self.store, latest_changes["orders"], amounts),
            *price_writes,
            *version_writes,
            Append("malformed_changes", batch.filter(changes.is_malformed())),
        ]

    def result(self) -> DataFrame:
        return self.store.read("orders").select(
            "orderid", "customerid", "order_status", *TOTAL_COLUMNS
        )
