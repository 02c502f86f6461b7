"""Validate DataFrames against the integrity constraints declared in `schema`.

Row-level rules need a single scan and also work on streaming DataFrames. When several tables are
given, the rows are inserts and a `table_name` column identifies each row's target table.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.fitting import cast_to_field_sql, get_cast_error_code
from tillhouse.operators.derive import with_purchased_date
from tillhouse.operators.joins import (
    prefilter_by_keys,
    isolate_skew_join,
    union_by_name,
    with_match_flag,
)
from tillhouse.operators.tuning import break_codegen
from tillhouse.schema import FEEDBACK, TABLES, TEXT, Field, Table
from tillhouse.shop import Shop

# Rejection reasons. The first three are checked in this order.
TYPE = "type"
NOT_NULL = "not_null"
CHECK = "check"
UNVERIFIED = "unverified"
DUPLICATE = "duplicate"
FOREIGN_KEY = "foreign_key"
MISSING_ROW = "missing_row"
RESTRICT = "restrict"


@dataclass(frozen=True)
class _Rule:
    """A rule on column `name`. `broken` is its SQL violation predicate over cast and raw columns."""

    kind: str
    name: str
    problem: str
    broken: str


def raw_column_name(column: str) -> str:
    """Return the name under which a validated row keeps a column's raw input value."""
    return f"sent_{column}"


def validate_rows(df: DataFrame, *tables: Table) -> DataFrame:
    """Cast columns to their declared types and record the first rule that each row violates.

    Adds `outcome` (the rule kind) and `rule` (the column it applies to); both are null for a
    valid row. Input columns may be strings or already typed. Missing columns are not validated.
    """
    fields_by_table = _fields_present(df, tables)

    def first_violation(get_label: Callable[[_Rule], str]) -> Column:
        def build_case_sql(table: Table) -> str:
            rules = _build_rules(table, fields_by_table[table.name])
            return f"CASE {' '.join(f'WHEN {r.broken} THEN {get_label(r)!r}' for r in rules)} END"

        return F.expr(_per_table_sql(tables, build_case_sql))

    result_cols = {
        "outcome": first_violation(lambda r: r.kind),
        "rule": first_violation(lambda r: r.name),
    }
    return _break_codegen_if_mixed(
        _cast_columns(df, tables).withColumns(result_cols), tables
    )


def validate_update(
    df: DataFrame,
    table: Table,
    updated_cols: Collection[str],
    check_all_rules: bool = True,
) -> DataFrame:
    """Validate updated rows like `validate_rows`, casting only the new values in `updated_cols`.

    Args:
        check_all_rules: also apply the rules that reference no updated column.
    """
    fields = _fields_present(df, [table])[table.name]
    rules = [
        rule
        for rule in _build_rules(table, fields)
        if check_all_rules
        or any(re.search(rf"\b(sent_)?{name}\b", rule.broken) for name in updated_cols)
    ]

    def first_violation(attr: str) -> Column:
        cases = " ".join(
            f"WHEN {rule.broken} THEN {getattr(rule, attr)!r}" for rule in rules
        )
        return F.expr(f"CASE {cases} END")

    result_cols = {"outcome": first_violation("kind"), "rule": first_violation("name")}
    return _cast_columns(df, [table], updated_cols).withColumns(result_cols)


def find_violations(df: DataFrame, kind: str, *tables: Table) -> DataFrame:
    """Return one row per input row and violated rule of this kind, with `rule` and `problem`."""
    fields_by_table = _fields_present(df, tables)

    def build_violations_sql(table: Table) -> str | None:
        rule_exprs = [
            f"IF({rule.broken}, struct('{rule.name}' AS rule, '{rule.problem}' AS problem), NULL)"
            for rule in _build_rules(table, fields_by_table[table.name])
            if rule.kind == kind
        ]
        return f"array({', '.join(rule_exprs)})" if rule_exprs else None

    violations_sql = (
        _per_table_sql(tables, build_violations_sql)
        or "NULL::ARRAY<STRUCT<rule: STRING, problem: STRING>>"
    )
    return _cast_columns(df, tables).selectExpr(
        "*", f"inline(array_compact({violations_sql}))"
    )


def reject_where(
    df: DataFrame, condition: Column, outcome: str, rule: str
) -> DataFrame:
    """Mark validated rows that meet the condition as rejected, keeping any earlier rejection."""
    should_reject = F.col("outcome").isNull() & condition
    return df.withColumns(
        {
            "outcome": F.when(should_reject, outcome).otherwise(F.col("outcome")),
            "rule": F.when(should_reject, rule).otherwise(F.col("rule")),
        }
    )


def reject_matches(
    df: DataFrame, keys: DataFrame, outcome: str, rule: str
) -> DataFrame:
    """Reject validated rows that match one of `keys`, which must be distinct."""
    flagged = with_match_flag(df, isolate_skew_join(keys), "_matches")
    return reject_where(flagged, F.col("_matches"), outcome, rule).drop("_matches")


def validate_reviews(reviews: DataFrame, shop: Shop) -> DataFrame:
    """Add the author's purchase date to each review, then validate it and reject it if unverified."""
    dated_reviews = with_purchased_date(reviews, shop.orders, shop.orderlines)
    return reject_unverified(validate_rows(isolate_skew_join(dated_reviews), FEEDBACK))


def reject_unverified(reviews: DataFrame) -> DataFrame:
    """Reject validated reviews without a `purchased_date`. Only a type error takes precedence."""
    is_unverified = F.col("purchased_date").isNull()
    keep_outcome = ~is_unverified | (F.col("outcome") == TYPE)
    cleared = reviews.withColumn("outcome", F.when(keep_outcome, F.col("outcome")))
    return reject_where(cleared, is_unverified, UNVERIFIED, "purchased_date")


def reject_orphans(df: DataFrame, table: Table, shop: Shop) -> DataFrame:
    """Reject validated rows that reference a missing parent. Null foreign keys are allowed."""
    for field in table.foreign_keys:
        parent_keys = shop.table(field.parent).select(field.name)
        is_orphan = F.col(field.name).isNotNull() & ~F.col("_has_parent")
        df = with_match_flag(df, parent_keys, "_has_parent")
        df = reject_where(df, is_orphan, FOREIGN_KEY, field.name).drop("_has_parent")
    return df


def format_key(columns: Sequence[str]) -> Column:
    """Format a simple or composite key as a single string, such as `17:4`."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit("<null>")) for name in columns
    ]
    return F.concat_ws(":", *parts)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, ignoring keys that contain a null."""
    key_counts = df.dropna(subset=list(key)).groupBy(*key).count()
    return key_counts.filter(F.col("count") > 1).select(*key)


def find_key_conflicts(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming keys that are duplicated within the batch or already stored."""
    incoming_counts = (
        incoming.dropna(subset=list(key))
        .groupBy(*key)
        .agg(
            F.count_distinct("row_id").alias("sent_rows"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    stored_counts = (
        prefilter_by_keys(stored, incoming, key)
        .groupBy(*key)
        .agg(F.count("*").alias("stored_rows"))
    )
    return (
        incoming_counts.join(stored_counts, list(key), "left")
        .fillna({"stored_rows": 0})
        .filter(F.col("stored_rows") + F.col("sent_rows") > 1)
        .select(
            format_key(key).alias("row_key"), "stored_rows", "sent_rows", "first_row_id"
        )
    )


def find_orphans(shop: Shop, table: Table) -> DataFrame:
    """Return one row per foreign key violation in the stored rows of `table`."""
    return union_by_name(
        shop.table(table.name)
        .dropna(subset=field.name)
        .join(shop.table(field.parent), field.name, "left_anti")
        .select(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("rule"),
            format_key(table.key).alias("row_key"),
            F.col(field.name).alias("missing_id"),
        )
        for field in table.foreign_keys
    )


def get_child_tables(parent: Table) -> list[Table]:
    """Return the tables that have a foreign key to `parent`."""
    return [
        t
        for t in TABLES.values()
        if any(f.parent == parent.name for f in t.foreign_keys)
    ]


def count_blocking_references(
    shop: Shop, parent: Table, parent_ids: DataFrame | None = None
) -> DataFrame:
    """Count, per child table, the rows that block deleting a `parent` row or updating its key.

    Args:
        parent_ids: the parent rows to check; defaults to all of them.
    """
    key = parent.generated_id
    counts = union_by_name(
        shop.table(child.name)
        .groupBy(key, F.lit(child.name).alias("child_table"))
        .agg(F.count("*").alias("child_rows"))
        for child in get_child_tables(parent)
    ).join(shop.table(parent.name), key, "left_semi")
    if parent_ids is not None:
        counts = counts.join(parent_ids, key, "left_semi")
    return counts.select(
        F.lit(parent.name).alias("table_name"),
        F.col(key).alias("parent_id"),
        "child_table",
        "child_rows",
    )


def _per_table_sql(
    tables: Sequence[Table], build_sql: Callable[[Table], str | None]
) -> str | None:
    """Build SQL that selects the expression for each row's target table."""
    if len(tables) == 1:
        return build_sql(tables[0])
    cases = [
        f"WHEN '{table.name}' THEN {sql}"
        for table in tables
        if (sql := build_sql(table))
    ]
    return f"CASE table_name {' '.join(cases)} END" if cases else None


def _fields_present(df: DataFrame, tables: Sequence[Table]) -> dict[str, list[Field]]:
    """Return the fields in `df`, by table. In multi-table inserts, ids are always foreign keys."""
    return {
        table.name: [
            field
            for field in (table.fields if len(tables) == 1 else table.writable)
            if field.name in df.columns
        ]
        for table in tables
    }


def _build_rules(table: Table, fields: Sequence[Field]) -> list[_Rule]:
    type_rules = [
        _Rule(
            TYPE,
            f.name,
            get_cast_error_code(f),
            f"{raw_column_name(f.name)} IS NOT NULL AND {f.name} IS NULL",
        )
        for f in fields
    ]
    not_null_rules = [
        _Rule(NOT_NULL, f.name, "missing", f"{raw_column_name(f.name)} IS NULL")
        for f in fields
        if f.required
    ]
    check_rules = [
        _Rule(CHECK, f.name, "not_allowed", f"({table.checks[f.name]}) IS FALSE")
        for f in fields
        if f.name in table.checks
    ]
    return [*type_rules, *not_null_rules, *check_rules]


def _cast_columns(
    df: DataFrame, tables: Sequence[Table], subset: Collection[str] | None = None
) -> DataFrame:
    """Cast the table columns, or a `subset`, to their declared types, keeping the raw values."""
    input_types = {column.name: column.dataType for column in df.schema}
    fields_by_table = _fields_present(df, tables)

    def build_cast_sql(name: str, table: Table) -> str | None:
        if all(field.name != name for field in fields_by_table[table.name]):
            return None
        if subset is not None and name not in subset:
            return name
        if input_types[name] == TEXT:
            return cast_to_field_sql(name, table[name])
        return f"try_cast({name} AS {table[name].type.simpleString()})"

    cast_exprs = {
        name: _per_table_sql(tables, lambda table: build_cast_sql(name, table))
        for name in input_types
    }
    typed = _break_codegen_if_mixed(df, tables).selectExpr(
        *[f"{sql} AS {name}" if sql else name for name, sql in cast_exprs.items()],
        *[
            f"{name} AS {raw_column_name(name)}"
            for name, sql in cast_exprs.items()
            if sql
        ],
    )
    return _break_codegen_if_mixed(typed, tables)


def _break_codegen_if_mixed(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    return break_codegen(df, "table_name") if len(tables) > 1 else df
