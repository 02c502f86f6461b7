"""Maintain the whole shop from the multi-table change log, including cross-table effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental import orders
from tillhouse.incremental.base import Maintainer, apply_deltas_to_stored_rows
from tillhouse.incremental.books import CreditTracker, PriceTracker, VersionTracker
from tillhouse.incremental.edits import rebase_edit_feed, build_edit_writes
from tillhouse.operators import changes, movements
from tillhouse.operators.changes import IMAGE_SPECS
from tillhouse.operators.joins import union_by_name
from tillhouse.parallel import run_concurrently
from tillhouse.schema import CARTLINES, CUSTOMERS, ORDERLINES, PRODUCTS, TABLES
from tillhouse.shop import SHOP
from tillhouse.sources.ledger import IdConflictError
from tillhouse.sources.scratch import materialize, materialize_all, scratch_scope
from tillhouse.sources.store import Append, Upsert, Write

Feeds = dict[str, DataFrame]


class ReplayMaintainer(Maintainer):
    """Applies changes as if processed sequentially in commit order, regardless of arrival order.

    Prices determine line values, lines sum to order totals, and a delivery credits the order total
    at that point. Dependencies are one-way, so each step is a single pass over the batch.
    """

    owner = SHOP

    def open(self) -> None:
        self.shop = self.shop.imported(
            self.store,
            *([] if "absent_orders" in self.store else self.opening()),
            products=["product_price", "total_sale", "stock"],
            orders=["order_price", "order_count"],
            customers=["cart_count", "total_paid"],
            orderlines=[],
            cartlines=[],
        )

    def opening(self) -> list[Write]:
        absent_orders_write = orders.absent_orders(self.shop.overlaid(self.store))
        return [
            absent_orders_write,
            *VersionTracker.TABLES,
            *PriceTracker.TABLES,
            *CreditTracker.TABLES,
        ]

    def relevant(self, rows: DataFrame) -> DataFrame:
        return rows

    def update(self, batch: DataFrame) -> list[Write]:
        feeds = {table: changes.get_change_feed(batch, table) for table in IMAGE_SPECS}
        self._refuse_loaded_ids(feeds["orders"])
        # Most steps read these two feeds, so materialize them to avoid rescanning the whole batch.
        reused_tables = ("orderlines", "products")
        feeds.update(
            zip(
                reused_tables,
                materialize_all(*[feeds[table] for table in reused_tables]),
            )
        )
        price_tracker = PriceTracker(self.store, "products")
        (amounts, price_writes), (latest_changes, version_writes) = run_concurrently(
            self.store.spark,
            lambda: price_tracker.take_in(feeds["orderlines"], feeds["products"]),
            lambda: VersionTracker(self.store).take_in(feeds),
        )
        new_prices = price_tracker.latest_prices(feeds["products"])
        order_writes, product_write, customer_writes = run_concurrently(
            self.store.spark,
            lambda: orders.build_order_writes(
                self.store, latest_changes["orders"], amounts
            ),
            lambda: self._products(feeds, latest_changes["products"], new_prices),
            lambda: self._customers(feeds, amounts),
        )
        return [
            product_write,
            *order_writes,
            *customer_writes,
            Upsert(
                "orderlines",
                latest_changes["orderlines"].drop("last_seq"),
                ORDERLINES.key,
            ),
            Upsert(
                "cartlines", latest_changes["cartlines"].drop("last_seq"), CARTLINES.key
            ),
            *price_writes,
            *version_writes,
            Append("malformed_changes", batch.filter(changes.is_malformed())),
        ]

    def take_edit(self, log: DataFrame, edit_id: str) -> None:
        """Apply a bulk edit immediately, unless it has already been applied to the store."""
        self.open()
        if edit_id in (applied_edit_ids := self.store.notes.get("edits_taken", [])):
            return
        with scratch_scope(self.store.spark):
            for name in log.agg(F.collect_set("table_name")).first()[0]:
                shop, table = self.shop.overlaid(self.store), TABLES[name]
                feed = materialize(
                    rebase_edit_feed(
                        shop.table(name), table, changes.get_change_feed(log, name)
                    )
                )
                self.store.stage(*build_edit_writes(shop, self.store, table, feed))
            self.store.commit(edits_taken=[*applied_edit_ids, edit_id])

    def result(self) -> DataFrame:
        return self.store.read("customers").select(
            "customerid", "total_paid", "cart_count"
        )

    def _refuse_loaded_ids(self, order_feed: DataFrame) -> None:
        """Raise on order ID collisions, since loads and the log source assign IDs independently."""
        if "orders_outcomes" in self.store:
            inserted_ids = order_feed.filter("op = 'INSERT'").select("new.orderid")
            if conflict := self.store.read("orders_outcomes", inserted_ids).first():
                raise IdConflictError(
                    f"the log inserts order {conflict.orderid}, an id that a load gave out"
                )

    def _products(
        self, feeds: Feeds, latest_changes: DataFrame, new_prices: DataFrame
    ) -> Write:
        zero_deltas = feeds["products"].selectExpr(
            "new.productid", "0L AS sign", "0 AS quantity"
        )
        stock_deltas = movements.compute_stock_deltas(
            union_by_name([changes.to_signed_rows(feeds["orderlines"]), zero_deltas])
        )
        columns = (*IMAGE_SPECS["products"].needed, "product_price")
        new_values = latest_changes.join(new_prices, "productid", "full").select(
            "productid", F.struct(*columns)
        )
        updated = (
            apply_deltas_to_stored_rows(
                self.store, "products", stock_deltas, PRODUCTS.key
            )
            .join(new_values.toDF("productid", "new"), "productid", "left")
            .withColumns(
                {name: F.coalesce(F.col("new")[name], name) for name in columns}
            )
        )
        return Upsert("products", updated.drop("new"), PRODUCTS.key)

    def _customers(self, feeds: Feeds, amounts: DataFrame) -> list[Write]:
        credit_deltas, credit_writes = CreditTracker(self.store).take_in(
            feeds["orders"], amounts
        )
        cart_lines = changes.to_signed_rows(feeds["cartlines"])
        deltas = credit_deltas.selectExpr("customerid", "credit", "0L AS sign").union(
            cart_lines.selectExpr("customerid", "0L AS credit", "sign")
        )
        net_deltas = movements.sum_deltas(
            deltas, CUSTOMERS.key, total_paid="credit", cart_count="sign"
        )
        updated = apply_deltas_to_stored_rows(
            self.store, "customers", net_deltas, CUSTOMERS.key
        )
        return [Upsert("customers", updated, CUSTOMERS.key), *credit_writes]
