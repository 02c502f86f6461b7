"""Streaming jobs that track cart contents and sessionize cart activity."""

from __future__ import annotations

from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import MICROS_PER_MINUTE, epoch_micros
from tillhouse.incremental.base import Maintainer
from tillhouse.operators import changes
from tillhouse.schema import CARTLINES
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Create, Replace, Upsert, Write
from tillhouse.streaming.runner import StreamOptions, run_log_stream

SESSION_GAP_MINUTES = 30

_COUNTED_OPS = {"added": "INSERT", "edited": "UPDATE", "removed": "DELETE"}


class CartContents(Maintainer):
    """Maintains the cart lines table from `changes.last_writes` aggregated over the whole stream."""

    def opening(self) -> list[Write]:
        snapshot_df = self.shop.cartlines.withColumn(
            "last_seq", F.lit(None).cast("bigint")
        )
        return [Replace("cartlines", snapshot_df)]

    def relevant(self, df: DataFrame) -> DataFrame:
        return changes.get_change_feed(df, "cartlines")

    def update(self, batch_df: DataFrame) -> list[Write]:
        return [Upsert("cartlines", batch_df, CARTLINES.key)]

    def result(self) -> DataFrame:
        return self.store.read("cartlines")


class CartSessions(Maintainer):
    """Sessionizes each customer's cart changes, splitting on inactivity longer than the session gap.

    Spark's session window requires a watermark, which would drop late changes. Here a late change
    is merged into the adjacent stored sessions, combining two if it closes the gap between them.
    """

    def opening(self) -> list[Write]:
        session_ddl = (
            "customerid BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ"
        )
        return [
            Create(
                "cart_sessions",
                f"{session_ddl}, added BIGINT, edited BIGINT, removed BIGINT",
            )
        ]

    def relevant(self, df: DataFrame) -> DataFrame:
        customer_id = F.coalesce("new.customerid", "old.customerid").alias("customerid")
        return changes.get_change_feed(df, "cartlines").select(
            "seq", "ts", "op", customer_id
        )

    def update(self, batch_df: DataFrame) -> list[Write]:
        gap = F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
        # Changes in the same gap-sized time bucket always share a session. Pre-aggregating them
        # limits the window below to a few dozen rows per day, even for the busiest customer.
        bucket = epoch_micros("ts") - F.pmod(
            epoch_micros("ts"), F.lit(SESSION_GAP_MINUTES * MICROS_PER_MINUTE)
        )
        buckets_df = batch_df.groupBy("customerid", bucket.alias("slot")).agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            *[
                F.count_if(F.col("op") == op).alias(name)
                for name, op in _COUNTED_OPS.items()
            ],
        )
        lookback_df = batch_df.groupBy("customerid").agg(
            (F.min("ts") - gap).alias("reach")
        )
        stored_df = self.store.read("cart_sessions", lookback_df.select("customerid"))
        affected_df = (
            stored_df.join(lookback_df, "customerid")
            .filter("session_end >= reach")
            .drop("reach")
        )

        customer_window = Window.partitionBy("customerid").orderBy("session_start")
        previous_end = F.max("session_end").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions_df = materialize(
            affected_df.unionByName(buckets_df.drop("slot"))
            .withColumn("after_pause", F.col("session_start") > previous_end + gap)
            .withColumn("session", F.count_if("after_pause").over(customer_window))
            .groupBy("customerid", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *[F.sum(name).alias(name) for name in _COUNTED_OPS],
            )
            .drop("session")
        )
        key = ["customerid", "session_start"]
        return [Upsert.superseding("cart_sessions", affected_df, sessions_df, key)]

    def result(self) -> DataFrame:
        return self.store.read("cart_sessions")


def stream_cart_contents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Apply upserts and deletes from the change stream to the cart lines table.

    The streaming state holds the latest change for each line, so duplicate or out-of-order changes
    cannot overwrite newer data.
    """
    get_latest_changes = partial(changes.last_writes, table="cartlines")
    return run_log_stream(
        CartContents, spark, data_dir, out_dir, reduce=get_latest_changes, **options
    )


def stream_cart_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Group each customer's cart activity into sessions, counting additions, edits and removals."""
    return run_log_stream(CartSessions, spark, data_dir, out_dir, **options)
