"""State trackers for applying late-arriving changes correctly.

Each tracker declares its state tables and turns a batch into a result plus its state writes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import changes, movements, pricing
from tillhouse.operators.changes import ROW_ID_COLUMNS
from tillhouse.operators.joins import (
    broadcast_if_small,
    isolate_skew_join,
    union_by_name,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Append, Create, Replace, Store, Upsert, Write

_ROW_ID_SCHEMA = "first_id BIGINT, last_id BIGINT, table_name STRING"
_IMAGE_SCHEMA = (
    "seq BIGINT, sign BIGINT, orderid BIGINT, productid BIGINT, quantity INT"
)


def find_later_stored_rows(
    stored: DataFrame, batch: DataFrame, key: str, order_by: str = "seq"
) -> DataFrame:
    """Return stored rows with a higher `order_by` value than some batch row with the same key.

    Files that end before the batch's first row are skipped, so the cost scales with how late the
    batch is rather than with the size of the history.
    """
    recent = stored.filter(F.col(order_by) > batch.agg(F.min(order_by)).scalar())
    cutoffs = isolate_skew_join(batch.groupBy(key).agg(F.min(order_by).alias("since")))
    return isolate_skew_join(
        recent.join(cutoffs, key).filter(f"{order_by} > since").select(stored.columns)
    )


class VersionTracker:
    """Tracks the latest sequence number for each key, including deleted keys.

    This prevents a late change from overwriting a newer one or restoring a deleted row.
    """

    TABLES = (Create("row_versions", f"{_ROW_ID_SCHEMA}, known_seq BIGINT"),)

    def __init__(self, store: Store) -> None:
        self.store = store

    def take_in(
        self, feeds: Mapping[str, DataFrame]
    ) -> tuple[dict[str, DataFrame], list[Write]]:
        """Return each table's `changes.last_writes` without stale rows, plus the state writes."""
        latest = {
            table: changes.last_writes(feed, table) for table, feed in feeds.items()
        }
        incoming = union_by_name(
            changes.with_row_id(rows, table) for table, rows in latest.items()
        )
        stored = self.store.read("row_versions", incoming.select(ROW_ID_COLUMNS))
        newer_changes = materialize(
            incoming.join(stored, ROW_ID_COLUMNS, "left").filter(
                "known_seq IS NULL OR last_seq > known_seq"
            )
        )
        versions = newer_changes.selectExpr(*ROW_ID_COLUMNS, "last_seq AS known_seq")
        changes_by_table = {
            table: newer_changes.filter(F.col("table_name") == table).select(
                rows.columns
            )
            for table, rows in latest.items()
        }
        return changes_by_table, [Upsert("row_versions", versions, ROW_ID_COLUMNS)]


class PriceTracker:
    """Tracks the price history of repriced products and the value of each order line image.

    When a price change arrives late, later images are revalued and the difference is recorded.
    """

    TABLES = (
        Create("price_steps", "productid BIGINT, seq BIGINT, product_price BIGINT"),
        Create("line_values", f"{_IMAGE_SCHEMA}, amount BIGINT"),
    )

    def __init__(self, store: Store, catalogue: str) -> None:
        """The `catalogue` table supplies each `product_price` until its first price change."""
        self.store, self.catalogue = store, catalogue
        self.steps = store.read("price_steps")
        self.values = store.read("line_values")

    def take_in(
        self, line_feed: DataFrame, product_feed: DataFrame
    ) -> tuple[DataFrame, list[Write]]:
        """Return the `amount` and `lines` deltas by `orderid` and `seq`, plus the state writes."""
        new_images = changes.to_signed_rows(line_feed).drop("ts")
        repricings = self._repricings(product_feed)
        product_ids = broadcast_if_small(
            union_by_name([new_images, repricings]).select("productid")
        )
        catalogue = self.store.read(self.catalogue, product_ids)
        products = materialize(catalogue.select("productid", "product_price"))
        price_history = self.store.read("price_steps", product_ids)
        repricings = materialize(repricings.join(products, "productid", "left_semi"))

        stale_values = find_later_stored_rows(self.values, repricings, "productid")
        previous_amounts = movements.sum_deltas(
            stale_values, new_images.columns, booked="amount"
        )
        images = new_images.selectExpr("*", "0L AS booked", "sign AS lines").union(
            previous_amounts.selectExpr("*", "0L AS lines")
        )

        never_repriced = products.join(
            price_history.filter("seq IS NULL"), "productid", "left_anti"
        )
        amounts = materialize(
            pricing.with_prices_as_of(
                images, union_by_name([never_repriced, price_history, repricings])
            )
            .withColumn("amount", movements.signed_value() - F.col("booked"))
            .select(*self.values.columns, "lines")
        )
        initial_prices = never_repriced.join(repricings, "productid", "left_semi")
        new_history = union_by_name([repricings, initial_prices])
        writes = [
            Append("price_steps", new_history),
            Append("line_values", amounts.drop("lines")),
        ]
        return amounts, writes

    def latest_prices(self, product_feed: DataFrame) -> DataFrame:
        """Return the latest price of each product the feed reprices, once the feed is applied."""
        repricings = self._repricings(product_feed)
        later_prices = find_later_stored_rows(self.steps, repricings, "productid")
        return pricing.latest_prices(repricings.union(later_prices))

    def amended(self, products: DataFrame) -> Replace:
        """Return a write replacing the latest tracked prices with those set outside the log."""
        latest_seqs = self.steps.groupBy("productid").agg(F.max("seq").alias("seq"))
        overrides = latest_seqs.join(
            products.selectExpr("productid", "product_price AS edited"), "productid"
        )
        price_history = self.steps.join(overrides, ["productid", "seq"], "left")
        price = F.coalesce("edited", "product_price")
        return Replace(
            "price_steps",
            price_history.withColumn("product_price", price).drop("edited"),
        )

    def _repricings(self, product_feed: DataFrame) -> DataFrame:
        return pricing.get_repricings(product_feed).select(self.steps.columns)


class CreditTracker:
    """Tracks the amount credited for each delivery.

    When a late change alters an order's value as of a delivery, the difference is credited.
    Depends on the `PriceTracker` state and the order totals in the same store.
    """

    TABLES = (
        Create(
            "credits", "seq BIGINT, orderid BIGINT, customerid BIGINT, credit BIGINT"
        ),
    )

    def __init__(self, store: Store) -> None:
        self.store = store
        self.credits = store.read("credits")
        self.values = store.read("line_values")

    def take_in(
        self, order_feed: DataFrame, amounts: DataFrame
    ) -> tuple[DataFrame, list[Write]]:
        """Return `credit` deltas with their `customerid`, plus the state writes.

        Args:
            amounts: The deltas returned by `PriceTracker.take_in` for the same batch.
        """
        new_deliveries = changes.get_deliveries(order_feed)
        stale_credits = find_later_stored_rows(self.credits, amounts, "orderid")
        previous_credits = movements.sum_deltas(
            stale_credits, new_deliveries.columns, booked="credit"
        )
        deliveries = materialize(
            new_deliveries.selectExpr("*", "0L AS booked").union(previous_credits)
        )

        # Roll back each order's total to its value before the earliest affected delivery.
        order_ids = isolate_skew_join(deliveries.select("orderid").distinct())
        later_values = find_later_stored_rows(self.values, deliveries, "orderid")
        totals = union_by_name(
            self.store.read(table, order_ids) for table in ("orders", "absent_orders")
        )
        value_deltas = [
            totals.selectExpr("orderid", "order_price AS amount"),
            movements.sum_deltas(later_values, ["orderid"], amount=-F.col("amount")),
            later_values,
            amounts.join(order_ids, "orderid", "left_semi"),
        ]
        credited = pricing.credits(deliveries, union_by_name(value_deltas))
        credit_deltas = materialize(
            credited.selectExpr(*new_deliveries.columns, "credit - booked AS credit")
        )
        return credit_deltas, [Append("credits", credit_deltas)]
