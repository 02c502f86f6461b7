"""Batch jobs that apply a log to the stored tables.

The first run against an `out_dir` initializes the state from the snapshot. Every run then applies
only unprocessed log records, so reruns are idempotent and the result does not depend on how the
log is split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.balances import (
    CartCountMaintainer,
    SpendMaintainer,
    StockMaintainer,
)
from tillhouse.incremental.base import apply_log
from tillhouse.incremental.merges import (
    CatalogueMaintainer,
    OrderLinesMergeMaintainer,
    OrdersMergeMaintainer,
)
from tillhouse.incremental.orders import RepricedTotalsMaintainer
from tillhouse.incremental.requests import (
    PasswordMaintainer,
    ReviewEditMaintainer,
    VerifiedReviewMaintainer,
)


def apply_price_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reprice products from catalogue changes and keep the full history of sale prices.

    Version 0 is the snapshot price. Only a discount or list price change creates a new version.
    """
    return apply_log(CatalogueMaintainer, spark, data_dir, out_dir)


def apply_stock_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update units sold and stock from order line inserts, deletes and product or quantity edits."""
    return apply_log(StockMaintainer, spark, data_dir, out_dir)


def apply_order_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update order totals and line counts, using the price in effect at each order line change.

    Deleting a line after a price change therefore leaves a residual amount in the order total.
    """
    return apply_log(RepricedTotalsMaintainer, spark, data_dir, out_dir)


def apply_cart_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update cart counts from cart changes. Reassigning a line adjusts both customers' counts."""
    return apply_log(CartCountMaintainer, spark, data_dir, out_dir)


def apply_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add to customer spend on every order transition to `delivered`. Spend is never reversed."""
    return apply_log(SpendMaintainer, spark, data_dir, out_dir)


def merge_orderline_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, deletes, quantity updates and key changes into the order lines table."""
    return apply_log(OrderLinesMergeMaintainer, spark, data_dir, out_dir)


def merge_order_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the orders table, partitioned by month."""
    return apply_log(OrdersMergeMaintainer, spark, data_dir, out_dir)


def verify_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Accept a new review only if its author has a delivered purchase, and set `purchased_date`."""
    results = apply_log(VerifiedReviewMaintainer, spark, data_dir, out_dir)
    return results.select(
        "submission_id", "customerid", "productid", "accepted", "purchased_date"
    )


def apply_feedback_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge edits into the stored reviews, revalidating the purchase and the column values."""
    return apply_log(ReviewEditMaintainer, spark, data_dir, out_dir)


def guarded_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each password change only if it supplies the current password (compare-and-set).

    The outcome is `updated`, `mismatch` (also for an unknown user), `too_long`, or `skipped` for a
    request containing a null. Requests are applied in id order, and a late-arriving request causes
    subsequent ones to be re-evaluated.
    """
    return apply_log(PasswordMaintainer, spark, data_dir, out_dir)
