"""Change log replay and order fulfilment workflows that apply all business rules together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental.base import apply_log
from tillhouse.incremental.replay import ReplayMaintainer
from tillhouse.incremental.requests import get_new_reviews
from tillhouse.operators import changes, derive, mutations
from tillhouse.schema import CHANGES, SUBMISSIONS
from tillhouse.shop import Shop
from tillhouse.sources.ledger import read_edit_id
from tillhouse.sources.readers import read_log
from tillhouse.sources.scratch import materialize_all, scratch_scope
from tillhouse.sources.store import Replace, Store


def replay_change_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    up_to: int | None = None,
) -> DataFrame:
    """Apply the multi-table change log to the shop in commit order.

    Products, orders, order lines, cart lines and customers are committed atomically. Returns each
    customer's spend and cart count. Later runs process new changes incrementally and correct any
    totals and credits affected by late-arriving changes. `data_dir` may also be the output of a
    bulk edit, which is then applied exactly once to the shop's current state.

    Args:
        up_to: the last `seq` to replay, for a point-in-time view of the shop.

    Raises:
        IdConflictError: the log inserts an order whose id `load_orders` assigned to another order.
    """
    if edit_id := read_edit_id(spark, data_dir):
        maintainer = ReplayMaintainer.attached(spark, data_dir, out_dir)
        maintainer.take_edit(read_log(spark, data_dir, CHANGES), edit_id)
        return maintainer.result()
    return apply_log(ReplayMaintainer, spark, data_dir, out_dir, up_to)


def fulfil_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply order line changes, mark open orders delivered, credit customers and validate reviews.

    Everything is computed from `data_dir` and committed atomically, so reruns are idempotent.
    Returns, per customer, the number of newly delivered orders, the amount credited for them, the
    total paid and the number of new reviews accepted.
    """
    shop = Shop.open(spark, data_dir).without_derived()
    store = Store.for_job(spark, out_dir, "fulfil_orders")
    with scratch_scope(spark):
        line_feed = changes.get_change_feed(
            read_log(spark, data_dir, CHANGES), "orderlines"
        )
        latest_changes, reviews = materialize_all(
            changes.last_writes(line_feed, "orderlines"),
            get_new_reviews(read_log(spark, data_dir, SUBMISSIONS)).distinct(),
        )
        updated_lines = changes.apply_last_writes(
            shop.orderlines, latest_changes, "orderlines"
        )
        store.stage(Replace("orderlines", updated_lines.drop("last_seq")))

        status_update = mutations.advance_order_status(
            shop.orders.withColumn("was_open", ~derive.is_delivered())
        )
        shop = shop.replacing(
            orderlines=store.read("orderlines"), orders=status_update.table
        )
        orders, reviews = materialize_all(
            shop.totalled_orders,
            derive.with_purchased_date(reviews, shop.orders, shop.orderlines),
        )
        accepted_reviews = reviews.filter("purchased_date IS NOT NULL")
        store.commit(
            Replace("products", shop.stocked_products),
            Replace("orders", orders.drop("was_open")),
            Replace("customers", derive.with_total_paid(shop.customers, orders)),
            Replace("accepted_reviews", accepted_reviews),
            Replace("refused_reviews", reviews.filter("purchased_date IS NULL")),
            Replace(
                "statements",
                _build_account_statements(shop.customers, orders, accepted_reviews),
            ),
        )
    return store.read("statements")


def _build_account_statements(
    customers: DataFrame, orders: DataFrame, accepted_reviews: DataFrame
) -> DataFrame:
    credits = (
        orders.filter(derive.is_delivered())
        .groupBy("customerid")
        .agg(
            F.count_if("was_open").alias("orders_swept"),
            F.sum(F.when(F.col("was_open"), F.col("order_price")).otherwise(0)).alias(
                "credited"
            ),
            F.sum("order_price").alias("total_paid"),
        )
    )
    review_counts = accepted_reviews.groupBy("customerid").agg(
        F.count("*").alias("reviews_passed")
    )
    customer_totals = derive.with_totals(
        customers.select("customerid"), credits, ["customerid"]
    )
    return derive.with_totals(customer_totals, review_counts, ["customerid"])
