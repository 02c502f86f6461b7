"""Incremental aggregates computed as an initial value plus a sum of deltas.

Sums are order-independent, so late-arriving changes need no special handling. Each update upserts
only the rows affected by its batch.
"""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.base import Maintainer, apply_deltas_to_stored_rows
from tillhouse.operators import changes, derive, movements
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Create, Replace, Upsert, Write


class BalanceMaintainer(Maintainer):
    """Maintain a balance table from the change feed of one source table.

    Attributes:
        opens_new_keys: Whether keys missing from the table are initialized to 0 instead of ignored.
    """

    follows: ClassVar[str]
    table: ClassVar[str]
    key: ClassVar[tuple[str, ...]]
    opens_new_keys: ClassVar[bool] = False

    @abstractmethod
    def net_change(self, changes_df: DataFrame) -> DataFrame:
        """Aggregate a change feed into balance deltas, with one row per key."""

    def relevant(self, batch_df: DataFrame) -> DataFrame:
        return changes.get_change_feed(batch_df, self.follows)

    def update(self, changes_df: DataFrame) -> list[Write]:
        deltas_df = self.net_change(changes_df)
        updated_df = apply_deltas_to_stored_rows(
            self.store, self.table, deltas_df, self.key, self.opens_new_keys
        )
        return [Upsert(self.table, updated_df, self.key)]

    def result(self) -> DataFrame:
        return self.store.read(self.table)


class StockMaintainer(BalanceMaintainer):
    """Maintain units sold and stock for each product."""

    follows = "orderlines"
    table = "product_stock"
    key = ("productid",)

    def opening(self) -> list[Write]:
        stock_df = self.shop.stocked_products.select("productid", "total_sale", "stock")
        return [Replace(self.table, stock_df, ranged_by="productid")]

    def net_change(self, changes_df: DataFrame) -> DataFrame:
        return movements.compute_stock_deltas(changes.to_signed_rows(changes_df))


class CartCountMaintainer(BalanceMaintainer):
    """Maintain the number of cart lines for each customer."""

    follows = "cartlines"
    table = "cart_counts"
    key = ("customerid",)

    def opening(self) -> list[Write]:
        counts_df = self.shop.table("customers", "cart_count").select(
            "customerid", "cart_count"
        )
        return [Replace(self.table, counts_df, ranged_by="customerid")]

    def net_change(self, changes_df: DataFrame) -> DataFrame:
        return movements.compute_cart_deltas(changes.to_signed_rows(changes_df))


class SpendMaintainer(BalanceMaintainer):
    """Maintain each customer's total paid, valuing each delivery at the order's snapshot total."""

    follows = "orders"
    table = "customer_spend"
    key = ("customerid",)

    def opening(self) -> list[Write]:
        totals_df = derive.compute_order_totals(
            self.shop.orderlines, self.shop.products
        )
        self.store.stage(
            Replace("order_values", totals_df.drop("order_count"), ranged_by="orderid")
        )
        customers_df = self.shop.customers.selectExpr("customerid", "0L AS deliveries")
        orders_df = self.shop.orders.drop("order_price")
        priced_orders_df = orders_df.join(self.store.read("order_values"), "orderid")
        spend_df = derive.with_total_paid(customers_df, priced_orders_df)
        return [Replace(self.table, spend_df, ranged_by="customerid")]

    def net_change(self, changes_df: DataFrame) -> DataFrame:
        delivery_counts_df = materialize(
            changes.get_deliveries(changes_df).groupBy("orderid", "customerid").count()
        )
        order_values_df = self.store.read(
            "order_values", delivery_counts_df.select("orderid")
        )
        priced_deliveries_df = derive.with_totals(
            delivery_counts_df, order_values_df, ["orderid"]
        )
        amount_paid = F.col("count") * F.col("order_price")
        return movements.sum_deltas(
            priced_deliveries_df, self.key, deliveries="count", total_paid=amount_paid
        )


class HourlySalesMaintainer(BalanceMaintainer):
    """Maintain net units and net value per category and clock hour, using snapshot prices."""

    follows = "orderlines"
    table = "hourly_sales"
    key = ("sale_date", "sale_hour", "categoryid")
    opens_new_keys = True

    def opening(self) -> list[Write]:
        schema = "sale_date DATE, sale_hour INT, categoryid BIGINT, net_units BIGINT, net_value BIGINT"
        catalogue_df = self.shop.products.select(
            "productid", "categoryid", "product_price"
        )
        return [Create(self.table, schema), Replace("catalogue", catalogue_df)]

    def net_change(self, changes_df: DataFrame) -> DataFrame:
        hourly_units_df = (
            changes.to_signed_rows(changes_df)
            .groupBy(
                F.to_date("ts").alias("sale_date"),
                F.hour("ts").alias("sale_hour"),
                "productid",
            )
            .agg(F.sum(movements.signed_units()).alias("units"))
            .join(self.store.read("catalogue"), "productid")
        )
        sales_value = F.col("units") * F.col("product_price")
        return movements.sum_deltas(
            hourly_units_df, self.key, net_units="units", net_value=sales_value
        )
