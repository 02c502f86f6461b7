"""Bulk DELETE and UPDATE jobs on the shop's tables.

Each job writes the edited table and a `shop_changes` change log, numbered from `first_seq`.
`replay_change_log` applies that log to a shop exactly once, regardless of its sequence numbers,
which remain available for the shop's own log. All other log consumers reject sequence numbers they
have already processed. To edit a shop in one step, see `plans.changes.statements`.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import constraints, mutations
from tillhouse.operators.changes import to_change_log
from tillhouse.operators.joins import union_by_name, with_match_flag
from tillhouse.schema import CHANGES, DELIVERED, NEW_ORDER, ORDERLINES
from tillhouse.shop import Shop
from tillhouse.sources.ledger import EDIT_ID
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Replace, Store

_OLD_LINE_KEY = ["old.orderid", "old.productid"]


def delete_where(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ordered_before: date = date(2023, 6, 1),
    first_seq: int = 1,
) -> DataFrame:
    """Delete the lines of stale new orders. Returns every line, marked `kept` or `deleted`."""
    shop = Shop.open(spark, data_dir)
    is_stale = (F.col("order_status") == NEW_ORDER) & (
        F.col("order_date") < ordered_before
    )
    stale_orders = shop.orders.filter(is_stale).select("orderid")
    delete_result = mutations.delete_where(
        with_match_flag(shop.orderlines, stale_orders, "stale"), F.col("stale")
    )
    feed = materialize(delete_result.feed)

    store = Store.for_job(spark, out_dir, "delete_where")
    _commit_edit(
        store,
        Replace("orderlines", delete_result.table.drop("stale")),
        Replace(
            CHANGES.name, to_change_log(feed, "orderlines", _OLD_LINE_KEY, first_seq)
        ),
    )
    retained_lines = store.read("orderlines").withColumn("outcome", F.lit("kept"))
    return retained_lines.union(
        feed.select("old.*").drop("stale").withColumn("outcome", F.lit("deleted"))
    )


def update_where(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    withdrawn: str = "Qessal Cable K1",
    replacement: str = "Velmoq Cable B2",
    quantity: int = 5,
    first_seq: int = 1,
) -> DataFrame:
    """Replace a withdrawn product with `quantity` units of another in all undelivered orders.

    Returns every matched line, marked `updated`, or `conflict` if its order would contain the
    replacement twice. If several products have the replacement's name, the lowest id is used.

    Raises:
        EditRejectedError: the quantity violates a constraint. Nothing is written.
    """
    shop = Shop.open(spark, data_dir)

    def find_product_ids(name: str) -> DataFrame:
        return shop.products.filter(F.col("product_name") == name).select("productid")

    replacement_id = F.lit(
        find_product_ids(replacement).agg(F.min("productid")).first()[0]
    )
    undelivered_orders = shop.orders.filter(F.col("order_status") != DELIVERED).select(
        "orderid"
    )
    order_lines = with_match_flag(
        shop.orderlines, find_product_ids(withdrawn), "withdrawn"
    )
    order_lines = with_match_flag(order_lines, undelivered_orders, "open")
    update_result = mutations.update_where(
        order_lines,
        F.col("withdrawn") & F.col("open") & replacement_id.isNotNull(),
        {"productid": replacement_id, "quantity": F.lit(quantity)},
        ORDERLINES.key,
    )

    validated = constraints.validate_rows(
        update_result.feed.select("new.*"), ORDERLINES
    )
    if violation := validated.select("outcome", "rule").dropna().first():
        raise mutations.EditRejectedError(
            f"the new lines break a rule: {violation.outcome} ({violation.rule})"
        )
    _commit_edit(
        Store.for_job(spark, out_dir, "update_where"),
        Replace("orderlines", update_result.table.select(shop.orderlines.columns)),
        Replace(
            CHANGES.name,
            to_change_log(update_result.feed, "orderlines", _OLD_LINE_KEY, first_seq),
        ),
    )
    updated = update_result.feed.withColumn("outcome", F.lit(mutations.UPDATED))
    conflicts = update_result.conflicts.selectExpr(
        "struct(*) AS old", "struct(*) AS new"
    )
    outcomes = union_by_name(
        [updated, conflicts.withColumn("outcome", F.lit(mutations.CONFLICT))]
    )
    return outcomes.selectExpr(
        "old.orderid",
        "old.productid AS old_productid",
        "old.quantity AS old_quantity",
        "new.productid",
        "new.quantity",
        "outcome",
    )


def advance_order_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, first_seq: int = 1
) -> DataFrame:
    """Apply the three status transitions to all orders in sequence. Returns every change made."""
    update_result = mutations.advance_order_status(Shop.open(spark, data_dir).orders)
    _commit_edit(
        Store.for_job(spark, out_dir, "advance_order_status"),
        Replace("orders", update_result.table),
        Replace(
            CHANGES.name,
            to_change_log(
                update_result.feed, "orders", ["step", "old.orderid"], first_seq
            ),
        ),
    )
    return update_result.feed.selectExpr(
        "old.orderid",
        "step",
        "old.order_status AS old_status",
        "new.order_status AS new_status",
    )


def _commit_edit(store: Store, *writes: Replace) -> None:
    store.commit(*writes, **{EDIT_ID: uuid4().hex})
