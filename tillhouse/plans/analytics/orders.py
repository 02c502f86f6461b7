"""Order analytics: daily backlog and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.operators import changes
from tillhouse.operators.derive import is_delivered
from tillhouse.schema import CHANGES, DELIVERED, ORDER_STATUSES
from tillhouse.shop import Shop
from tillhouse.sources.readers import read_log
from tillhouse.sources.scratch import materialize

OPEN_STATUSES = [status for status in ORDER_STATUSES if status != DELIVERED]


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day open order counts and ages by status, for each day with order changes.

    An order's state comes from its change with the highest `seq` up to that day. Orders with the
    same status, order date and validity interval are aggregated before being exploded by day.
    """
    feed = changes.get_change_feed(read_log(spark, data_dir, CHANGES), "orders")
    orderid = F.coalesce("new.orderid", "old.orderid").alias("orderid")
    daily_states = materialize(
        feed.groupBy(orderid, F.to_date("ts").alias("since"))
        .agg(
            F.max(F.struct("seq", "new.order_status", "new.order_date")).alias("state")
        )
        .select("orderid", "since", "state.*")
    )
    snapshot = Shop.open(spark, data_dir).orders.select(
        "orderid", "order_status", "order_date"
    )
    is_open = F.col("order_status").isin(OPEN_STATUSES)
    seq_desc_window = Window.partitionBy("orderid").orderBy(F.desc_nulls_last("seq"))
    status_intervals = (
        daily_states.unionByName(snapshot.filter(is_open), allowMissingColumns=True)
        .withColumn(
            "until",
            F.min("since").over(
                seq_desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(is_open)
        .groupBy("order_status", "order_date", "since", "until")
        .count()
    )

    report_dates = daily_states.agg(F.collect_set("since").alias("days"))
    backlog = (
        status_intervals.withColumn("days", report_dates.scalar())
        .withColumn("report_date", F.explode("days"))
        .filter("(since > report_date OR until <= report_date) IS NOT TRUE")
        .groupBy("report_date", "order_status")
        .agg(
            F.sum("count").alias("open_orders"),
            F.min("order_date").alias("oldest_order_date"),
            F.expr(
                "sum(count * datediff(report_date, order_date)) / sum(count) AS mean_age_days"
            ),
        )
    )
    return (
        report_dates.select(F.explode("days").alias("report_date"))
        .withColumn("order_status", F.explode(F.lit(OPEN_STATUSES)))
        .join(backlog, ["report_date", "order_status"], "left")
        .fillna({"open_orders": 0})
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month.

    An order in any status makes its customer active, but only delivered orders count as revenue.
    """
    shop = Shop.open(spark, data_dir)
    delivered_revenue = F.when(is_delivered(), F.col("order_price")).otherwise(0)
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        shop.totalled_orders.groupBy(
            "customerid", month_start("order_date").alias("month")
        )
        .agg(F.sum(delivered_revenue).alias("revenue"))
        .join(shop.customers, "customerid", "left_semi")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customerid"))
        )
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .select(
            *("cohort_month", "months_since", "cohort_size", "active_customers"),
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "revenue",
            F.sum("revenue").over(cohort_window).alias("revenue_to_date"),
        )
    )
