"""Run batches of bulk DELETE and UPDATE statements on the shop in `out_dir`.

Missing tables are first copied from `data_dir`. Each statement is committed separately, together
with the derived values it changes and a progress marker, so rerunning the same list resumes after
the last committed statement. To apply a list again, use a different `batch` name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental.edits import build_edit_writes
from tillhouse.incremental.figures import UpsertWithBeforeImage
from tillhouse.operators.constraints import format_key
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.mutations import UPDATED, EditRejectedError
from tillhouse.operators.statements import Delete, Statement, Update, evaluate_statement
from tillhouse.schema import PRODUCTS, TABLES
from tillhouse.shop import SHOP, Shop
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import DELETED, Append, Create, Store, Upsert, Write

WITHHELD = "withheld"

_TABLES_WITH_DERIVED_COLUMNS = ("products", "orders", "customers")

_QESSAL_PREDICATE = (
    "productid IN (SELECT productid FROM {products} WHERE manufacturer = 'Qessal')"
)
_ACCESSORIES_FROM_CLAUSE = "FROM {categories} WHERE category_name = 'Accessory'"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _in_orders_sql(condition: str) -> str:
    return f"orderid IN (SELECT orderid FROM {{orders}} WHERE {condition})"


# Delete stale order lines, discount one manufacturer's products and increase their in-transit
# quantities, then mark all in-transit orders as delivered.
MONTH_END_STATEMENTS = (
    Delete(
        "orderlines",
        _in_orders_sql("order_status = 'new order' AND order_date < '2023-06-01'"),
    ),
    Update("products", "manufacturer = 'Qessal'", {"discount": "25"}),
    Update(
        "orderlines",
        f"{_QESSAL_PREDICATE} AND " + _in_orders_sql("order_status = 'in transit'"),
        {"quantity": "5"},
    ),
    Update("orders", "order_status = 'in transit'", {"order_status": "'delivered'"}),
)

# Data cleanup updates, some of which may violate constraints.
CLEANUP_STATEMENTS = (
    Update(
        "products",
        f"categoryid IN (SELECT categoryid {_ACCESSORIES_FROM_CLAUSE})",
        {"categoryid": f"SELECT min(categoryid) {_ACCESSORIES_FROM_CLAUSE}"},
    ),
    Update(
        "categories",
        "category_name = 'Accessory'",
        {"categoryid": "categoryid + 1000BD"},
    ),
    Update(
        "products",
        "manufacturer = 'Velmoq'",
        {"product_name": "product_name || ' ' || chip"},
    ),
    Update(
        "orderlines",
        _in_orders_sql("order_status = 'new order'"),
        {"quantity": "quantity - 1"},
    ),
    Update(
        "customers",
        "true",
        {"username": f"translate(username, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"},
    ),
    Update("orders", "customerid IS NULL", {"customerid": "0"}),
)

# Takes the current shop state and a statement, and returns the statement's writes and report rows.
StatementHandler = Callable[[Shop, Statement], tuple[list[Write], DataFrame]]


def edit_shop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    statements: Sequence[Statement] = MONTH_END_STATEMENTS,
    batch: str = "",
) -> DataFrame:
    """Run deletes and updates, propagating the changes to prices, stock, totals and spend.

    Returns every derived product, order or customer value that was changed by each
    statement.

    Raises:
        EditRejectedError: a statement would violate a constraint. Earlier ones remain committed.
    """
    store = Store.for_job(spark, out_dir, SHOP)
    report_schema = (
        "column_name STRING, entity_id BIGINT, old_value BIGINT, new_value BIGINT"
    )
    shop = Shop.open(spark, data_dir).imported(
        store,
        products=["product_price", "total_sale", "stock"],
        orders=["order_price", "order_count"],
        customers=["cart_count", "total_paid"],
        orderlines=[],
    )

    def handle_statement(
        shop: Shop, statement: Statement
    ) -> tuple[list[Write], DataFrame]:
        feed = materialize(evaluate_statement(shop, statement, whole_rows=False))
        if violation := feed.select("outcome", "rule").dropna().first():
            raise EditRejectedError(
                f"{statement} breaks a rule: {violation.outcome} ({violation.rule})"
            )
        writes = build_edit_writes(
            shop, store, TABLES[statement.table], feed, with_before=True
        )
        derived_changes = [
            _changed_derived_values(store, w)
            for w in writes
            if _may_change_derived(statement, w.table)
        ]
        return writes, union_by_name(
            derived_changes or [spark.createDataFrame([], report_schema)]
        )

    return _run_pending_statements(
        shop,
        store,
        statements,
        batch,
        handle_statement,
        Create("edit_effects", report_schema),
    )


def validated_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    statements: Sequence[Update] = CLEANUP_STATEMENTS,
    batch: str = "",
) -> DataFrame:
    """Run updates with all constraints enforced, skipping any statement that has an invalid row.

    Returns every targeted row by its old key. The outcome is `updated`, the type of constraint the
    row violates, or `withheld` if the row is valid but another row in its statement is not.
    """
    store = Store.for_job(spark, out_dir, SHOP)

    def handle_statement(
        shop: Shop, statement: Update
    ) -> tuple[list[Write], DataFrame]:
        table = TABLES[statement.table]
        feed = materialize(evaluate_statement(shop, statement, whole_rows=True))
        all_valid = feed.filter("outcome IS NOT NULL").isEmpty()
        outcomes = feed.select(
            format_key([f"old.{name}" for name in table.key]).alias("row_key"),
            F.coalesce("outcome", F.lit(UPDATED if all_valid else WITHHELD)).alias(
                "outcome"
            ),
            "rule",
        )
        return (
            build_edit_writes(shop, store, table, feed) if all_valid else []
        ), outcomes

    report = Create("update_outcomes", "row_key STRING, outcome STRING, rule STRING")
    return _run_pending_statements(
        Shop.open(spark, data_dir), store, statements, batch, handle_statement, report
    ).drop("rule")


def _run_pending_statements(
    shop: Shop,
    store: Store,
    statements: Sequence[Statement],
    batch_name: str,
    handler: StatementHandler,
    report: Create,
) -> DataFrame:
    """Run the statements not yet committed to the store and return the whole batch's report."""
    batch_id = hashlib.sha256(
        repr((report.table, batch_name, *statements)).encode()
    ).hexdigest()[:16]
    if report.table not in store:
        store.stage(
            Create(report.table, f"batch STRING, statement_no INT, {report.columns}")
        )
    progress = store.notes.get("statements_run", {})
    for statement_no, statement in list(enumerate(statements, start=1))[
        progress.get(batch_id, 0) :
    ]:
        with scratch_scope(store.spark):
            writes, report_rows = handler(
                shop.imported(store, **{statement.table: []}), statement
            )
            report_rows = report_rows.withColumns(
                {"batch": F.lit(batch_id), "statement_no": F.lit(statement_no)}
            )
            store.commit(
                *writes,
                Append(report.table, report_rows),
                statements_run=progress | {batch_id: statement_no},
            )
    return store.read(report.table).filter(F.col("batch") == batch_id).drop("batch")


def _may_change_derived(statement: Statement, table_name: str) -> bool:
    """Return whether the statement's write to `table_name` can change derived values for any id."""
    if table_name not in _TABLES_WITH_DERIVED_COLUMNS:
        return False
    if table_name != statement.table:
        return True
    if isinstance(statement, Delete):
        return False
    # Only products have derived columns that depend on other columns in the same row.
    table = TABLES[table_name]
    return table is PRODUCTS or any(
        column in table.key or table[column].derived for column in statement.assignments
    )


def _changed_derived_values(store: Store, upsert: Upsert) -> DataFrame:
    """Return the derived values that differ between the upserted rows and the stored rows."""
    table = TABLES[upsert.table]
    derived_cols = [field.name for field in table.derived]
    after = (
        upsert.rows.filter(f"{DELETED} IS NULL")
        if DELETED in upsert.rows.columns
        else upsert.rows
    )

    def select_derived_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.col(table.generated_id).alias("entity_id"),
            F.struct(*derived_cols).alias(alias),
        )

    if isinstance(upsert, UpsertWithBeforeImage):
        before = upsert.before
    else:
        before = store.read(table.name, after.select(table.generated_id))
    stack_args = ", ".join(f"'{name}', old.{name}, new.{name}" for name in derived_cols)
    return (
        select_derived_struct(before, "old")
        .join(select_derived_struct(after, "new"), "entity_id")
        .selectExpr(
            "entity_id",
            f"stack({len(derived_cols)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
