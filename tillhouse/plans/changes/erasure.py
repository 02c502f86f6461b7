"""Erase customer accounts and personal data while retaining their sales records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.constraints import format_key
from tillhouse.operators.derive import is_delivered
from tillhouse.operators.joins import union_by_name, with_match_flag
from tillhouse.schema import CARTLINES, CUSTOMERS, FEEDBACK, ORDERS, Table
from tillhouse.shop import SHOP, Shop, replace_with_update_layout
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store


def erase_dormant_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ordered_before: date = date(2022, 7, 1),
) -> DataFrame:
    """Erase customers whose orders were all placed before `ordered_before` and are all delivered.

    Their cart lines and reviews are deleted, and their orders become guest orders. The four tables
    are fully rewritten and committed together, so no file in the new version contains an erased
    row. Directories of older versions must still be expired, and other jobs' ledgers are not
    modified. Returns every row that was `deleted` or `detached`.
    """
    store = Store.for_job(spark, out_dir, SHOP)
    shop = Shop.open(spark, data_dir).overlaid(store)
    is_old_delivered_order = (
        is_delivered() & (F.col("order_date") < ordered_before)
    ).eqNullSafe(True)
    dormancy_flags = shop.orders.groupBy("customerid").agg(
        F.bool_and(is_old_delivered_order).alias("dormant")
    )
    dormant_ids = materialize(
        dormancy_flags.filter("dormant")
        .join(shop.customers, "customerid", "left_semi")
        .drop("dormant")
    )
    tables = (CUSTOMERS, CARTLINES, FEEDBACK, ORDERS)
    flagged_tables = {
        table.name: with_match_flag(shop.table(table.name), dormant_ids, "erased")
        for table in tables
    }

    def apply_erasure(table: Table) -> DataFrame:
        df = flagged_tables[table.name]
        is_retained = ~F.col("erased")
        if table is ORDERS:
            return df.withColumn(
                "customerid", F.when(is_retained, F.col("customerid"))
            ).drop("erased")
        return df.filter(is_retained).drop("erased")

    def build_erasure_report(table: Table) -> DataFrame:
        erased_rows = flagged_tables[table.name].filter("erased")
        return erased_rows.select(
            F.lit(table.name).alias("table_name"),
            format_key(table.key).alias("row_key"),
            "customerid",
            F.lit("detached" if table is ORDERS else "deleted").alias("outcome"),
        )

    if any(table.name not in store for table in tables) or not dormant_ids.isEmpty():
        store.commit(
            *[
                replace_with_update_layout(table.name, apply_erasure(table))
                for table in tables
            ]
        )
    return union_by_name(map(build_erasure_report, tables))
