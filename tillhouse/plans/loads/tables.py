"""Load the insert log into the shop in `out_dir`, one target table per job.

A table missing from `out_dir` is first copied from `data_dir`. A single commit then appends the
valid rows, updates the affected derived columns, appends rejected rows to `<table>_quarantine`
and records every outcome in `<table>_outcomes`. Rows that already have an outcome are skipped,
so reruns are idempotent. For tables partitioned by an id that the incoming rows reference, only
the matching id ranges are read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import line_value
from tillhouse.incremental.figures import build_aggregate_writes, compute_line_deltas
from tillhouse.operators import loading
from tillhouse.operators.constraints import raw_column_name
from tillhouse.operators.derive import get_priced_lines
from tillhouse.operators.inserts import parse_inserts
from tillhouse.operators.loading import LOADED, ROLLED_BACK
from tillhouse.operators.ordered import total, with_running_aggregates
from tillhouse.parallel import run_concurrently
from tillhouse.schema import (
    CARTLINES,
    CATEGORIES,
    CUSTOMERS,
    FEEDBACK,
    INSERTS,
    ORDERLINES,
    ORDERS,
    PRODUCTS,
    Table,
)
from tillhouse.shop import SHOP, Shop
from tillhouse.sources.ledger import filter_unprocessed
from tillhouse.sources.readers import read_log
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import DELETED, Append, Store, Upsert, Write

# Takes the pre-load shop and the loaded rows, and returns outcome details keyed by `row_id`.
DetailsBuilder = Callable[[Shop, DataFrame], DataFrame]

_STATEMENT_OUTCOMES_TABLE = "statement_outcomes"


def load_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load categories with generated ids. Names may repeat, but must not be null or too long."""
    return _load_table(
        spark,
        data_dir,
        out_dir,
        CATEGORIES,
        _make_details_builder("categoryid", "category_name"),
    )


def load_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load customers with generated ids, accepting only the first valid row for each username."""
    build_details = _make_details_builder("customerid", "username", "dob")
    return _load_table(
        spark, data_dir, out_dir, CUSTOMERS, build_details, customers=["cart_count"]
    )


def load_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load products with generated ids and compute their sale prices."""
    build_details = _make_details_builder(
        "productid", "display_size", "stock", "product_price"
    )
    derived_columns = ["product_price", "total_sale", "stock"]
    return _load_table(
        spark, data_dir, out_dir, PRODUCTS, build_details, products=derived_columns
    )


def load_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load order headers with generated ids. Their total and line count start at 0."""
    build_details = _make_details_builder(*ORDERS.export_schema.names)
    return _load_table(
        spark,
        data_dir,
        out_dir,
        ORDERS,
        build_details,
        orders=["order_price", "order_count"],
    )


def load_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load reviews whose author has a delivered purchase, adding the date of the earliest one."""
    build_details = _make_details_builder("rate", "feedback_date", "purchased_date")
    return _load_table(
        spark, data_dir, out_dir, FEEDBACK, build_details, feedback=["purchased_date"]
    )


def load_cartlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load cart lines and update cart counts, reporting the running count after each loaded row."""

    def build_details(shop: Shop, lines: DataFrame) -> DataFrame:
        return _balance_after(
            lines, F.lit(1), shop.customers, "customerid", "cart_count"
        )

    return _load_table(
        spark, data_dir, out_dir, CARTLINES, build_details, customers=["cart_count"]
    )


def load_orderlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load order lines with per-row validation and update order totals, units sold and stock.

    Each loaded row's outcome includes the product's stock and the order's total after that row.
    """

    def build_details(shop: Shop, lines: DataFrame) -> DataFrame:
        priced_lines = get_priced_lines(lines, shop.products)
        stock_after, order_total_after = run_concurrently(
            spark,
            lambda: _balance_after(
                lines, -F.col("quantity"), shop.products, "productid", "stock"
            ),
            lambda: _balance_after(
                priced_lines, line_value(), shop.orders, "orderid", "order_price"
            ),
        )
        return stock_after.join(order_total_after, "row_id")

    derived_columns = {
        "products": ["total_sale", "stock"],
        "orders": ["order_price", "order_count"],
    }
    return _load_table(
        spark, data_dir, out_dir, ORDERLINES, build_details, **derived_columns
    )


def validated_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load order lines atomically per statement: one invalid row fails its whole statement.

    Returns each statement's row count, invalid row count and commit status. A late-arriving row
    causes its statement and all later ones to be revalidated, and the stored lines and aggregates
    to be corrected, so the result does not depend on how the log is split into batches.
    """
    store = Store.for_job(spark, out_dir, SHOP)
    with scratch_scope(spark):
        shop, batch = _read_shop_and_batch(
            store, data_dir, ORDERLINES, _STATEMENT_OUTCOMES_TABLE, {}
        )
        if _STATEMENT_OUTCOMES_TABLE not in store:
            shop = _prefilter_shop(shop, store, ORDERLINES, batch)
            validation_results = loading.validate_insert_statements(
                shop, ORDERLINES, batch
            )
            outcomes_write = Append(
                _STATEMENT_OUTCOMES_TABLE,
                _select_raw_values(validation_results, batch.columns),
            )
            store.commit(
                *_build_table_writes(shop, store, ORDERLINES, validation_results),
                outcomes_write,
            )
        elif not batch.isEmpty():
            store.commit(*_revalidate_statements(shop, store, batch))
    return (
        store.read(_STATEMENT_OUTCOMES_TABLE)
        .groupBy("statement_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("outcome").isin(LOADED, ROLLED_BACK)).alias("bad_rows"),
            F.bool_and(F.col("outcome") == LOADED).alias("is_committed"),
        )
    )


def _load_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table: Table,
    build_details: DetailsBuilder,
    **derived: Sequence[str],
) -> DataFrame:
    """Load one table with per-row validation; `derived` lists the derived columns to maintain."""
    store = Store.for_job(spark, out_dir, SHOP)
    outcomes_table = f"{table.name}_outcomes"
    with scratch_scope(spark):
        shop, batch = _read_shop_and_batch(
            store, data_dir, table, outcomes_table, derived
        )
        if outcomes_table in store and batch.isEmpty():
            return store.read(outcomes_table)
        shop = _prefilter_shop(shop, store, table, batch)
        validation_results = loading.validate_inserts(shop, table, batch)
        details, writes = run_concurrently(
            spark,
            lambda: build_details(
                shop, loading.get_loaded_rows(validation_results, table, "row_id")
            ),
            lambda: _build_table_writes(shop, store, table, validation_results),
        )
        outcomes = validation_results.select("row_id", "outcome").join(
            details, "row_id", "left"
        )
        store.commit(*writes, Append(outcomes_table, outcomes))
    return store.read(outcomes_table)


def _read_shop_and_batch(
    store: Store,
    data_dir: str,
    table: Table,
    outcomes_table: str,
    derived: Mapping[str, Sequence[str]],
) -> tuple[Shop, DataFrame]:
    """Ensure the table and derived columns are stored, and return the shop and unprocessed rows."""
    spark = store.spark
    incoming = parse_inserts(read_log(spark, data_dir, INSERTS), table)
    shop, batch = run_concurrently(
        spark,
        lambda: Shop.open(spark, data_dir).imported(
            store, **{table.name: [], **derived}
        ),
        lambda: materialize(
            filter_unprocessed(incoming, store, outcomes_table, "row_id").distinct()
        ),
    )
    return shop, batch


def _prefilter_shop(shop: Shop, store: Store, table: Table, rows: DataFrame) -> Shop:
    """Prune the shop to the ranges holding the rows' parents and stored rows with the same keys."""
    return shop.overlaid(
        store, near=rows.select([field.name for field in table.foreign_keys])
    )


def _build_table_writes(
    shop: Shop, store: Store, table: Table, validation_results: DataFrame
) -> list[Write]:
    """Build writes that append loaded rows, quarantine rejected rows and update aggregates."""
    loaded = loading.get_loaded_rows(validation_results, table)
    rejected = loading.get_rejected_rows(
        validation_results, table, "statement_id", "ts"
    )
    signed_rows = loaded.selectExpr("*", "1L AS sign")
    return [
        # Derived columns that the shop does not store are computed on first access.
        Append(table.name, loaded.select(shop.table(table.name).columns)),
        Append(f"{table.name}_quarantine", rejected),
        *build_aggregate_writes(store, compute_line_deltas(shop, table, signed_rows)),
    ]


def _select_raw_values(
    validation_results: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return validation_results.withColumn(
        "quantity", F.col(raw_column_name("quantity"))
    ).select(*columns, "outcome")


def _revalidate_statements(shop: Shop, store: Store, batch: DataFrame) -> list[Write]:
    """Revalidate from the batch's earliest statement onward and return the corrective writes."""
    key = list(ORDERLINES.key)
    min_statement_id = batch.agg(F.min("statement_id")).first()[0]
    previous_outcomes = materialize(
        store.read(_STATEMENT_OUTCOMES_TABLE).filter(
            F.col("statement_id") >= min_statement_id
        )
    )
    previously_loaded = previous_outcomes.filter(F.col("outcome") == LOADED)
    rows = batch.unionByName(previous_outcomes.drop("outcome"))
    shop = _prefilter_shop(shop, store, ORDERLINES, rows)
    rolled_back_shop = shop.replacing(
        orderlines=shop.orderlines.join(previously_loaded, key, "left_anti")
    )
    validation_results = loading.validate_insert_statements(
        rolled_back_shop, ORDERLINES, rows
    )

    loaded = loading.get_loaded_rows(validation_results, ORDERLINES, "row_id")
    rows_to_insert = loaded.join(previously_loaded, "row_id", "left_anti").drop(
        "row_id"
    )
    keys_to_delete = materialize(
        previously_loaded.join(loaded, "row_id", "left_anti").select(key)
    )
    rows_to_delete = materialize(store.read("orderlines", keys_to_delete))
    signed_rows = rows_to_insert.selectExpr("*", "1L AS sign").unionByName(
        rows_to_delete.selectExpr("*", "-1L AS sign")
    )

    rejected = loading.get_rejected_rows(
        validation_results, ORDERLINES, "statement_id", "ts"
    )
    tombstones = loaded.join(previous_outcomes, "row_id", "left_semi").select(
        "row_id", F.lit(True).alias(DELETED)
    )
    quarantine_updates = rejected.unionByName(tombstones, allowMissingColumns=True)
    return [
        Upsert.superseding("orderlines", rows_to_delete, rows_to_insert, key),
        Upsert("orderlines_quarantine", quarantine_updates, ["row_id"]),
        Upsert(
            _STATEMENT_OUTCOMES_TABLE,
            _select_raw_values(validation_results, batch.columns),
            ["statement_id", "row_id"],
        ),
        *build_aggregate_writes(
            store, compute_line_deltas(shop, ORDERLINES, signed_rows)
        ),
    ]


def _make_details_builder(*columns: str) -> DetailsBuilder:
    return lambda _, rows: rows.select("row_id", *columns)


def _balance_after(
    rows: DataFrame, amount: Column, parents: DataFrame, key: str, balance_column: str
) -> DataFrame:
    """Return `<balance_column>_after` per row: the parent's stored balance plus a running total."""
    deltas = rows.select("row_id", key, amount.alias("amount"))
    running_totals = with_running_aggregates(
        deltas, [key], ["row_id"], so_far=total(F.col("amount"))
    )
    new_balance = (F.col(balance_column) + F.col("so_far")).alias(
        f"{balance_column}_after"
    )
    affected_parents = parents.join(running_totals.select(key), key, "left_semi")
    return running_totals.join(affected_parents, key).select("row_id", new_balance)
