"""Streaming jobs for restocking: sold-out alerts and trending products."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.incremental.base import Maintainer
from tillhouse.incremental.books import find_later_stored_rows
from tillhouse.operators import changes, movements
from tillhouse.operators.joins import broadcast_if_small, union_by_name
from tillhouse.operators.ordered import top_n_per_group, total, with_running_aggregates
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Append, Create, Replace, Upsert, Write
from tillhouse.streaming.runner import StreamOptions, run_log_stream

# A product is trending if it accounts for at least 1/N of a day's units.
TRENDING_SHARE_DENOMINATOR = 500

# A daily summary keeps fewer than N counters and undercounts by at most 1/N of the day's units.
SUMMARY_SIZE = 1000


class SoldOutAlerts(Maintainer):
    """Records the changes that took a product's stock from positive to zero or below.

    Each alert depends on all earlier changes, so a batch rolls each affected product back to its
    earliest new change and replays from there, replacing the subsequent alerts.
    """

    def opening(self) -> list[Write]:
        alert_ddl = (
            "seq BIGINT, productid BIGINT, stock_before BIGINT, stock_after BIGINT"
        )
        return [
            Replace(
                "stock",
                self.shop.stocked_products.select("productid", "stock").dropna(),
            ),
            Create("stock_steps", "productid BIGINT, seq BIGINT, step BIGINT"),
            Create("alerts", alert_ddl),
        ]

    def relevant(self, df: DataFrame) -> DataFrame:
        return changes.get_change_feed(df, "orderlines")

    def update(self, batch_df: DataFrame) -> list[Write]:
        lines_df = changes.to_signed_rows(batch_df)
        stock_df = self.store.read(
            "stock", broadcast_if_small(lines_df.select("productid"))
        )
        deltas_df = materialize(
            movements.sum_deltas(
                lines_df, ["productid", "seq"], step=-movements.signed_units()
            )
            .filter("step <> 0")
            .join(stock_df, "productid", "left_semi")
        )
        net_deltas_df = movements.sum_deltas(deltas_df, ["productid"], stock="step")
        replay_df = find_later_stored_rows(
            self.store.read("stock_steps"), deltas_df, "productid"
        )
        # Rows with a null seq sort first and sum to the stock level before the replayed deltas.
        baseline_dfs = [
            stock_df.join(net_deltas_df, "productid", "left_semi").selectExpr(
                "productid", "stock AS step"
            ),
            movements.sum_deltas(replay_df, ["productid"], step=-F.col("step")),
        ]
        timeline_df = union_by_name([deltas_df, replay_df, *baseline_dfs])
        alerts_df = materialize(
            with_running_aggregates(
                timeline_df, ["productid"], ["seq"], after=total(F.col("step"))
            )
            .selectExpr(
                "seq",
                "productid",
                "after - step AS stock_before",
                "after AS stock_after",
            )
            .filter("seq IS NOT NULL AND stock_before > 0 AND stock_after <= 0")
        )
        stale_alerts_df = find_later_stored_rows(
            self.store.read("alerts"), deltas_df, "productid"
        )
        return [
            Upsert.superseding(
                "alerts", stale_alerts_df, alerts_df, ["seq", "productid"]
            ),
            Upsert(
                "stock",
                movements.apply_deltas(stock_df, net_deltas_df, ["productid"]),
                ["productid"],
            ),
            Append("stock_steps", deltas_df),
        ]

    def result(self) -> DataFrame:
        return self.store.read("alerts")


class TrendingProducts(Maintainer):
    """Tracks each day's heavy-hitter products in a bounded-size Misra-Gries summary.

    When a merge leaves too many counters, all are decremented until the excess ones reach zero and
    are dropped. The error bound holds for any merge order (Agarwal et al., "Mergeable summaries",
    PODS 2012).
    """

    def opening(self) -> list[Write]:
        day_ddl = "sale_date DATE, day_units BIGINT, undercount BIGINT"
        counters_ddl = "counters ARRAY<STRUCT<productid: BIGINT, units: BIGINT>>"
        return [Create("day_summaries", f"{day_ddl}, {counters_ddl}")]

    def relevant(self, df: DataFrame) -> DataFrame:
        return (
            changes.get_change_feed(df, "orderlines")
            .filter("op = 'INSERT' AND new.quantity > 0")
            .selectExpr(
                "seq", "date(ts) AS sale_date", "new.productid", "new.quantity AS units"
            )
        )

    def update(self, batch_df: DataFrame) -> list[Write]:
        batch_totals_df = batch_df.groupBy("sale_date").agg(
            F.sum("units").alias("day_units")
        )
        stored_df = self.store.read("day_summaries").join(
            batch_totals_df, "sale_date", "left_semi"
        )
        daily_totals_df = (
            union_by_name(
                [batch_totals_df.withColumn("undercount", F.lit(0)), stored_df]
            )
            .groupBy("sale_date")
            .agg(
                F.sum("day_units").alias("day_units"),
                F.sum("undercount").alias("undercount"),
            )
        )
        merged_counts_df = (
            union_by_name(
                [batch_df, stored_df.select("sale_date", F.inline("counters"))]
            )
            .groupBy("sale_date", "productid")
            .agg(F.sum("units").alias("units"))
        )
        rank_window = Window.partitionBy("sale_date").orderBy(
            F.desc("units"), "productid"
        )
        top_counters_df = (
            top_n_per_group(merged_counts_df, rank_window, SUMMARY_SIZE)
            .groupBy("sale_date")
            .agg(
                F.collect_list(F.struct("productid", "units")).alias("counters"),
                F.expr(f"max(IF(sort_position = {SUMMARY_SIZE}, units, 0)) AS cut"),
            )
        )
        filter_expr = "filter(counters, counter -> counter.units > cut)"
        decrement_expr = (
            "named_struct('productid', counter.productid, 'units', counter.units - cut)"
        )
        summaries_df = daily_totals_df.join(top_counters_df, "sale_date").selectExpr(
            "sale_date",
            "day_units",
            "undercount + cut AS undercount",
            f"transform({filter_expr}, counter -> {decrement_expr}) AS counters",
        )
        return [Upsert("day_summaries", summaries_df, ["sale_date"])]

    def result(self) -> DataFrame:
        return (
            self.store.read("day_summaries")
            .select("*", F.inline("counters"))
            .filter(f"(units + undercount) * {TRENDING_SHARE_DENOMINATOR} >= day_units")
            .select("sale_date", "productid", "units")
        )


def stream_sold_out_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Emit an alert each time an order line change takes a product's stock to zero or below."""
    return run_log_stream(SoldOutAlerts, spark, data_dir, out_dir, **options)


def approx_trending_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Track each day's top-selling products from new order lines, with approximate counts.

    The result includes every product with at least 0.2% of a day's units and none below 0.1%. Counts
    are never overestimated, and are underestimated by at most 0.1% of the day's units.
    """
    return run_log_stream(TrendingProducts, spark, data_dir, out_dir, **options)
