"""Accept incoming reviews only if the reviewer has a delivered purchase of the product."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import epoch_micros
from tillhouse.incremental.base import Maintainer
from tillhouse.incremental.requests import VerifiedReviewMaintainer
from tillhouse.operators import changes, derive, purchases
from tillhouse.operators.joins import (
    broadcast_if_small,
    isolate_skew_join,
    union_by_name,
)
from tillhouse.schema import CHANGES, SUBMISSIONS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Append, Create, Replace, Upsert, Write
from tillhouse.streaming.runner import StreamOptions, run_log_stream


class SnapshotReviewValidator(VerifiedReviewMaintainer):
    """Precomputes the snapshot's first purchases to avoid joining orders and lines in every batch."""

    def opening(self) -> list[Write]:
        purchases_df = derive.get_first_purchases(
            self.shop.orders, self.shop.orderlines
        )
        return [
            *super().opening(),
            Replace("first_purchases", purchases_df, ranged_by="customerid"),
        ]

    def dated(self, reviews_df: DataFrame) -> DataFrame:
        purchases_df = self.store.read(
            "first_purchases",
            broadcast_if_small(reviews_df.select(purchases.PURCHASE_KEY)),
        )
        return derive.join_first_purchases(reviews_df, purchases_df)


class LiveReviewValidator(Maintainer):
    """Validates each review against the customer's purchases as of its submission time.

    All order and line events are stored. A late change triggers revalidation of reviews submitted
    at or after its event time by any customer its order was ever delivered to. The `buyers` table
    indexes those orders by customer, so a batch reads only the relevant events.
    """

    logs = (SUBMISSIONS, CHANGES)

    def opening(self) -> list[Write]:
        orders_df = purchases.to_order_events(
            purchases.snapshot_to_signed_rows(self.shop.orders)
        )
        orders_df = orders_df.dropna(subset="customerid")
        lines_df = purchases.to_line_events(
            purchases.snapshot_to_signed_rows(self.shop.orderlines)
        )
        review_ddl = (
            "submission_id BIGINT, at BIGINT, customerid BIGINT, productid BIGINT"
        )
        return [
            Replace("order_events", orders_df, ranged_by="orderid"),
            Replace("line_events", lines_df, ranged_by="orderid"),
            Replace(
                "buyers",
                orders_df.select("customerid", "orderid"),
                ranged_by="customerid",
            ),
            Create("verdicts", f"{review_ddl}, accepted BOOLEAN, purchased_date DATE"),
        ]

    def relevant(self, df: DataFrame) -> DataFrame:
        is_new_review = F.col("submission_id").isNotNull() & (F.col("op") == "INSERT")
        affects_purchases = F.col("table_name").isin("orders", "orderlines")
        columns = ("submission_id", *purchases.PURCHASE_KEY, *CHANGES.schema.names)
        return df.filter(is_new_review | affects_purchases).select(*columns)

    def update(self, batch_df: DataFrame) -> list[Write]:
        def get_signed_rows(table: str) -> DataFrame:
            return changes.to_signed_rows(
                changes.get_change_feed(batch_df, table)
            ).withColumn("at", epoch_micros("ts"))

        new_orders_df = purchases.to_order_events(get_signed_rows("orders"))
        new_lines_df = purchases.to_line_events(get_signed_rows("orderlines"))
        self.store.stage(
            Append("order_events", new_orders_df),
            Append("line_events", new_lines_df),
            Append("buyers", new_orders_df.select("customerid", "orderid").dropna()),
        )

        submitted_df = batch_df.dropna(subset="submission_id").withColumn(
            "at", epoch_micros("ts")
        )
        affected_df = self._reopened(union_by_name([new_orders_df, new_lines_df]))
        reviews_df = union_by_name([submitted_df, affected_df]).select(
            "submission_id", "at", *purchases.PURCHASE_KEY
        )
        reviews_df = materialize(reviews_df)

        orders_df, lines_df = self._events_bearing_on(reviews_df)
        enriched_df = purchases.with_purchase_as_of(
            reviews_df, "submission_id", orders_df, lines_df
        )
        results_df = enriched_df.withColumn(
            "accepted", F.col("purchased_date").isNotNull()
        )
        # A review's timestamp is immutable. Including it in the key lets a batch skip older results.
        return [Upsert("verdicts", results_df, ["submission_id", "at"])]

    def result(self) -> DataFrame:
        return self.store.read("verdicts").select(
            "submission_id", "accepted", "purchased_date"
        )

    def _events_bearing_on(self, reviews_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the order and line events needed to validate the reviews, reading each table once.

        Most of a reviewer's purchases are for other products, so they are dropped before any sort.
        """
        buyers_df = self.store.read(
            "buyers", reviews_df.select("customerid").distinct()
        )
        order_buyers_df = materialize(purchases.get_order_buyers(buyers_df))
        lines_df = self.store.read("line_events", near=order_buyers_df)
        lines_df = materialize(
            purchases.filter_reviewed_lines(lines_df, order_buyers_df, reviews_df)
        )
        orders_df = self.store.read(
            "order_events", isolate_skew_join(lines_df.select("orderid").distinct())
        )
        return materialize(orders_df), lines_df

    def _reopened(self, new_events_df: DataFrame) -> DataFrame:
        """Return the stored validation results that the new events may invalidate."""
        results_df = self.store.read("verdicts")
        if not self.store.folders("verdicts"):
            return results_df
        first_changes_df = materialize(
            new_events_df.groupBy("orderid").agg(F.min("at").alias("since"))
        )
        buyers_df = (
            self.store.read("order_events", first_changes_df.select("orderid"))
            .join(first_changes_df, "orderid")
            .groupBy("customerid")
            .agg(F.min("since").alias("since"))
        )
        recent_df = results_df.filter(
            F.col("at") >= first_changes_df.agg(F.min("since")).scalar()
        )
        return recent_df.join(isolate_skew_join(buyers_df), "customerid").filter(
            "at >= since"
        )


def stream_verified_feedback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Return reviews that match a delivered purchase in the snapshot, with the purchase date."""
    results_df = run_log_stream(
        SnapshotReviewValidator, spark, data_dir, out_dir, **options
    )
    return results_df.filter("accepted").drop("accepted")


def stream_live_review_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Validate reviews against purchases as of submission time, accounting for order changes."""
    return run_log_stream(LiveReviewValidator, spark, data_dir, out_dir, **options)
