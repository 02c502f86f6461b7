"""Apply column defaults to inserts that specify only some of a table's columns.

An omitted column takes its default, or null if it has none. An explicit null stays null.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schema import SENT_DATE_PLACEHOLDER, Field, Table

METADATA_COLUMNS = ("row_id", "statement_id", "ts", "table_name")


def with_defaults(
    batch: DataFrame, table: Table, as_of: date | None = None
) -> DataFrame:
    """Add defaults for the table columns missing from `batch`, except a generated id.

    Args:
        as_of: the default for omitted dates; the current date if not given.
    """

    def get_default(field: Field) -> Column:
        if field.default == SENT_DATE_PLACEHOLDER:
            return F.lit(as_of) if as_of else F.current_date()
        return F.lit(field.default).cast(field.type)

    skip_cols = {*batch.columns, table.generated_id}
    return batch.withColumns(
        {f.name: get_default(f) for f in table.fields if f.name not in skip_cols}
    )


def parse_inserts(inserts: DataFrame, *tables: Table) -> DataFrame:
    """Filter the insert log to the given tables and flatten its cells into string columns.

    Omitted dates default to the date the row was sent, so the result does not depend on
    processing time.
    """
    fields = {field.name: field for table in tables for field in table.writable}
    columns = [
        name if f.parent else f"{_cell_text_sql(f)} AS {name}"
        for name, f in fields.items()
    ]
    return inserts.filter(
        F.col("table_name").isin([table.name for table in tables])
    ).selectExpr(*METADATA_COLUMNS, *columns)


def report_default_usage(inserts: DataFrame, *tables: Table) -> DataFrame:
    """For each row and column with a default, report the final text and whether it was defaulted."""
    cases = []
    for table in tables:
        usage_structs = [
            f"named_struct('column_name', '{field.name}', 'final_text', {_cell_text_sql(field)},"
            f" 'defaulted', {_cell_position_sql(field)} = 0)"
            for field in table.writable
            if field.default is not None
        ]
        if usage_structs:
            cases.append(f"WHEN '{table.name}' THEN array({', '.join(usage_structs)})")
    usage = inserts.selectExpr(
        *METADATA_COLUMNS, f"CASE table_name {' '.join(cases)} END AS decisions"
    )
    return usage.select(*METADATA_COLUMNS, F.inline_outer("decisions")).dropna(
        subset="column_name"
    )


def _cell_position_sql(field: Field) -> str:
    """Build SQL for the 1-based position of the field's first cell, or 0 if the row omits it."""
    return f"coalesce(array_position(cells.col, '{field.name}'), 0)"


def _cell_text_sql(field: Field) -> str:
    cell_sql = f"get(cells, int({_cell_position_sql(field)}) - 1).val"
    if field.default is None:
        return cell_sql
    default_sql = (
        "string(date(ts))"
        if field.default == SENT_DATE_PLACEHOLDER
        else f"'{field.default}'"
    )
    return f"IF({_cell_position_sql(field)} = 0, {default_sql}, {cell_sql})"
