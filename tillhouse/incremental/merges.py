"""Maintainers that merge changes into tables with last-write-wins semantics."""

from __future__ import annotations

from dataclasses import replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.incremental.base import Maintainer
from tillhouse.incremental.books import VersionTracker
from tillhouse.operators import changes, pricing
from tillhouse.operators.changes import IMAGE_SPECS
from tillhouse.operators.joins import (
    broadcast_if_small,
    isolate_skew_join,
    union_by_name,
)
from tillhouse.operators.ordered import numbered
from tillhouse.shop import replace_with_read_layout
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Append, Replace, Upsert, Write

INITIAL_SEQ = -1


class MergeMaintainer(Maintainer):
    """Merges changes into one shop table and publishes a new snapshot for each batch."""

    table: ClassVar[str]

    def relevant(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("table_name") == self.table)

    def opening(self) -> list[Write]:
        return list(VersionTracker.TABLES)

    def update(self, batch: DataFrame) -> list[Write]:
        feeds = {self.table: changes.get_change_feed(batch, self.table)}
        latest_changes, version_writes = VersionTracker(self.store).take_in(feeds)
        return [
            self.snapshot(latest_changes[self.table]),
            *version_writes,
            Append("malformed_changes", batch.filter(changes.is_malformed())),
        ]

    def result(self) -> DataFrame:
        return self.store.read(self.table)

    def snapshot(self, latest_changes: DataFrame) -> Replace:
        """Build a new table snapshot by merging in the output of `changes.last_writes`."""
        current = self.shop.overlaid(self.store).table(self.table)
        return replace_with_read_layout(
            self.table, changes.apply_last_writes(current, latest_changes, self.table)
        )


class OrderLinesMergeMaintainer(MergeMaintainer):
    table = "orderlines"


class OrdersMergeMaintainer(MergeMaintainer):
    """After the first batch, rewrites only the old and new month partitions of changed orders."""

    table = "orders"

    def snapshot(self, latest_changes: DataFrame) -> Replace:
        if self.table not in self.store:
            return super().snapshot(latest_changes)
        affected = union_by_name(
            [
                self.store.read(self.table, latest_changes.select("orderid")),
                latest_changes,
            ]
        )
        months = affected.agg(F.collect_set(year_month("order_date"))).first()[0]
        merged = changes.apply_last_writes(
            self.store.read_months(self.table, months), latest_changes, self.table
        )
        return replace(replace_with_read_layout(self.table, merged), months=months)


class CatalogueMaintainer(Maintainer):
    """Maintains each product's current attributes and price, along with its full price history."""

    def relevant(self, rows: DataFrame) -> DataFrame:
        return changes.get_change_feed(rows, "products")

    def opening(self) -> list[Write]:
        products = self.shop.products
        history = products.selectExpr(
            "productid",
            "0 AS price_version",
            f"bigint({INITIAL_SEQ}) AS seq",
            "bigint(NULL) AS next_seq",
            "discount",
            "original_price",
            "product_price",
        )
        versioned = products.withColumn("last_seq", F.lit(None).cast("bigint"))
        return [Replace("products", versioned), Replace("price_history", history)]

    def update(self, batch: DataFrame) -> list[Write]:
        products = self.store.read(
            "products", broadcast_if_small(batch.select("new.productid"))
        )
        repricings = pricing.get_repricings(batch).join(
            products, "productid", "left_semi"
        )
        history = materialize(self._histories(isolate_skew_join(repricings)))
        current_prices = history.filter("next_seq IS NULL").select(
            "productid", "product_price"
        )

        columns = (*IMAGE_SPECS["products"].needed, "last_seq")
        latest_changes = changes.last_writes(batch, "products").select(
            "productid", F.struct(*columns)
        )
        latest_value_sql = (
            "IF(last_seq IS NULL OR logged.last_seq > last_seq, logged.{0}, {0})"
        )
        updated = (
            products.join(latest_changes.toDF("productid", "logged"), "productid")
            .join(current_prices.toDF("productid", "new_price"), "productid", "left")
            .withColumns(
                {name: F.expr(latest_value_sql.format(name)) for name in columns}
            )
            .withColumn("product_price", F.coalesce("new_price", "product_price"))
            .select(products.columns)
        )
        return [
            Upsert("products", updated, ["productid"]),
            Upsert("price_history", history, ["productid", "price_version"]),
        ]

    def result(self) -> DataFrame:
        return self.store.read("price_history")

    def _histories(self, repricings: DataFrame) -> DataFrame:
        """Return the repriced products' full history, renumbered since changes may arrive late."""
        product_ids = isolate_skew_join(repricings.select("productid").distinct())
        stored = self.store.read("price_history", product_ids)
        prices = union_by_name([stored, repricings])
        initial_price_first = [F.col("price_version").eqNullSafe(0).desc(), "seq"]
        ranked = numbered(
            prices.drop("next_seq"), "place", initial_price_first, by=["productid"]
        )
        next_versions = ranked.selectExpr(
            "productid", "place - 1 AS place", "seq AS next_seq"
        )
        return (
            ranked.join(next_versions, ["productid", "place"], "left")
            .withColumn("price_version", (F.col("place") - 1).cast("int"))
            .select(stored.columns)
        )
