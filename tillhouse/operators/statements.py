"""Bulk DELETE and UPDATE statements, with constraint validation for the affected rows.

Conditions and assignments are Spark SQL expressions evaluated against the table as it was before
the statement. Subqueries reference shop tables in braces, such as `{orders}`; literal braces must
be escaped by doubling them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import constraints, derive
from tillhouse.operators.constraints import (
    DUPLICATE,
    FOREIGN_KEY,
    RESTRICT,
    UNVERIFIED,
    reject_where,
)
from tillhouse.operators.joins import (
    prefilter_by_keys,
    isolate_skew_join,
    union_by_name,
    with_match_flag,
)
from tillhouse.schema import FEEDBACK, PRODUCTS, TABLES, Table
from tillhouse.shop import Shop
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Delete:
    """Delete the rows of `table` for which `where` is true."""

    table: str
    where: str


@dataclass(frozen=True)
class Update:
    """Set columns, including key columns, in the rows of `table` for which `where` is true."""

    table: str
    where: str
    assignments: Mapping[str, str]

    def __post_init__(self) -> None:
        writable_columns = {
            f.name for f in TABLES[self.table].fields if f.writable or not f.derived
        }
        if invalid_columns := sorted(set(self.assignments) - writable_columns):
            raise ValueError(f"{invalid_columns} cannot be set in '{self.table}'")


Statement = Delete | Update


def evaluate_statement(shop: Shop, statement: Statement, whole_rows: bool) -> DataFrame:
    """Return the `old` and `new` images of each affected row, with the first rule it violates.

    `outcome` is null for a valid row, and otherwise `type`, `not_null`, `check`, `duplicate`,
    `foreign_key`, `restrict` or, for a review without a purchase, `unverified`. Materialize the
    result before reading it more than once.

    Args:
        whole_rows: also validate unassigned columns, which may hold unchecked data from an export.
    """
    table = TABLES[statement.table]
    existing = shop.table(statement.table)
    assignments = statement.assignments if isinstance(statement, Update) else {}
    select_list = ", ".join(
        f"({assignments.get(name, name)}) AS {name}" for name in existing.columns
    )
    query = f"SELECT struct(*) AS old, {select_list} FROM {{{table.name}}} WHERE {statement.where}"
    referenced_tables = {
        name: shop.table(name)
        for name in re.findall(r"\{(\w+)\}", query)
        if name in TABLES
    }
    df = existing.sparkSession.sql(query, **referenced_tables)

    if isinstance(statement, Delete):
        df = df.selectExpr("*", "string(NULL) AS outcome", "string(NULL) AS rule")
        if constraints.get_child_tables(table):
            df = materialize(df)
        df = _reject_referenced_parents(df, F.lit(True), table, shop)
        new_image = F.lit(None).cast(existing.schema.toNullable())
    else:
        df = constraints.validate_update(df, table, assignments, whole_rows)
        df = _validate_against_shop(df, table, shop, set(assignments), whole_rows)
        new_image = F.struct(*existing.columns)
    return df.select("old", new_image.alias("new"), "outcome", "rule")


def _validate_against_shop(
    df: DataFrame,
    table: Table,
    shop: Shop,
    assigned_columns: set[str],
    whole_rows: bool,
) -> DataFrame:
    unique_keys = [
        key
        for key in dict.fromkeys([table.key, table.unique])
        if assigned_columns & set(key) or whole_rows and key not in (table.key, ())
    ]
    # Materializing the updated rows is only worthwhile for constraints that read other rows.
    if (
        unique_keys
        or table is FEEDBACK
        or any(field.name in assigned_columns for field in table.foreign_keys)
    ):
        df = materialize(df)
    updated, existing = df, shop.table(table.name)
    for key in unique_keys:
        unchanged = existing.join(updated.select("old.*"), list(table.key), "left_anti")
        post_update_keys = (
            prefilter_by_keys(unchanged, updated, key)
            .select(*key)
            .union(updated.select(*key))
        )
        duplicate_keys = constraints.find_duplicate_keys(post_update_keys, key)
        df = constraints.reject_matches(df, duplicate_keys, DUPLICATE, ":".join(key))
    for field in table.foreign_keys:
        if field.name in assigned_columns:
            df = with_match_flag(
                df, shop.table(field.parent).select(field.name), "_known"
            )
            is_orphan = (
                _is_changed(field.name)
                & F.col(field.name).isNotNull()
                & ~F.col("_known")
            )
            df = reject_where(df, is_orphan, FOREIGN_KEY, field.name).drop("_known")
    if table.generated_id in assigned_columns:
        df = _reject_referenced_parents(
            df, _is_changed(table.generated_id), table, shop
        )

    if table is FEEDBACK:
        df = derive.join_first_purchases(
            df, derive.get_first_purchases(shop.orders, shop.orderlines, updated)
        )
        df = reject_where(
            df, F.col("purchased_date").isNull(), UNVERIFIED, "purchased_date"
        )
    elif table is PRODUCTS:
        df = derive.with_sale_price(df)
        if (
            "opening_stock" in assigned_columns
            and "stock" in set(existing.columns) - assigned_columns
        ):
            df = df.withColumn("stock", F.col("opening_stock") - F.col("total_sale"))
    return df


def _reject_referenced_parents(
    df: DataFrame, is_id_removed: Column, table: Table, shop: Shop
) -> DataFrame:
    """Reject rows whose id is deleted or changed while child rows still reference it."""
    if not (child_tables := constraints.get_child_tables(table)):
        return df
    id_column = table.generated_id
    old_rows = df.select("old.*")
    referenced_ids = union_by_name(
        prefilter_by_keys(shop.table(c.name), old_rows, [id_column]).select(id_column)
        for c in child_tables
    )
    df = df.withColumn("_old_id", F.col("old")[id_column])
    df = with_match_flag(
        df, isolate_skew_join(referenced_ids.distinct()).toDF("_old_id"), "_held"
    )
    return reject_where(df, is_id_removed & F.col("_held"), RESTRICT, id_column).drop(
        "_old_id", "_held"
    )


def _is_changed(column: str) -> Column:
    return ~F.col(column).eqNullSafe(F.col("old")[column])
