"""Build a shop from an export: validate tables, compute derived columns and commit atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name
from tillhouse.operators.validation import validate_export
from tillhouse.schema import DATE, TABLES, Table
from tillhouse.shop import SHOP, Shop, replace_with_update_layout
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.store import Replace, Store


def build_shop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate an export, compute all eight derived columns and publish it as a shop.

    Atomically replaces the shop in `out_dir`. Invalid rows are quarantined in `rejected_rows` with
    the rule they violated. Returns control totals computed from the written tables: loaded and
    rejected row counts, and the sum of each derived column (dates as days since the epoch).
    """
    store = Store.for_job(spark, out_dir, SHOP)
    with scratch_scope(spark):
        shop, rejected_df = validate_export(
            spark, Shop.open(spark, data_dir, verify=True).without_derived()
        )
        store.clear()
        # total_paid is aggregated from order totals, so stage those before computing customers.
        non_customer_tables = [name for name in TABLES if name != "customers"]
        store.stage(
            *[
                replace_with_update_layout(name, shop.complete(name))
                for name in non_customer_tables
            ]
        )
        customers = shop.overlaid(store).complete("customers")
        store.commit(
            replace_with_update_layout("customers", customers),
            Replace("rejected_rows", rejected_df),
        )
    return _control_totals(store)


def _control_totals(store: Store) -> DataFrame:
    def compute_table_totals(table: Table) -> DataFrame:
        map_entries = ["'loaded', count(*)", "'rejected', 0L"]
        for field in table.derived:
            value_expr = (
                f"unix_date({field.name})" if field.type == DATE else field.name
            )
            map_entries.append(f"'{field.name}', coalesce(sum({value_expr}), 0)")
        return (
            store.read(table.name)
            .selectExpr(f"map({', '.join(map_entries)}) AS totals")
            .selectExpr(
                f"'{table.name}' AS table_name", "explode(totals) AS (measure, total)"
            )
        )

    rejected_df = store.read("rejected_rows").selectExpr(
        "table_name", "'rejected'", "1L"
    )
    return (
        union_by_name(map(compute_table_totals, TABLES.values()))
        .union(rejected_df)
        .groupBy("table_name", "measure")
        .agg(F.sum("total").alias("total"))
    )
