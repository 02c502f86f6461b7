"""Load preparation steps that need no validation: applying defaults and assigning ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.inserts import parse_inserts, report_default_usage
from tillhouse.operators.loading import with_new_ids
from tillhouse.schema import INSERTS, TABLES, Table
from tillhouse.shop import Shop
from tillhouse.sources.readers import read_log
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Replace, Store


def insert_defaults(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply defaults to columns omitted from incoming rows, preserving explicit nulls.

    Writes the resulting rows, still as strings, to `completed_<table>`. Returns the final string
    value of every column that has a default, and whether the default was used.
    """
    inserts = read_log(spark, data_dir, INSERTS)
    parsed_inserts = materialize(parse_inserts(inserts, *TABLES.values()).distinct())

    def build_table_write(table: Table) -> Replace:
        columns = [
            "row_id",
            "statement_id",
            "ts",
            *[field.name for field in table.writable],
        ]
        table_rows = parsed_inserts.filter(F.col("table_name") == table.name).select(
            columns
        )
        return Replace(f"completed_{table.name}", table_rows)

    Store.for_job(spark, out_dir, "insert_defaults").commit(
        *map(build_table_write, TABLES.values())
    )
    report_cols = ("row_id", "column_name", "table_name", "final_text", "defaulted")
    return (
        report_default_usage(inserts, *TABLES.values()).select(*report_cols).distinct()
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table's next sequential ids to new categories, products, customers and orders.

    Ids are assigned in `row_id` order without gaps, so they do not depend on how the log is
    ordered or partitioned.
    """
    shop = Shop.open(spark, data_dir)
    existing_ids = {
        name: shop.table(name).select(table.generated_id)
        for name, table in TABLES.items()
        if table.generated_id
    }
    inserts = read_log(spark, data_dir, INSERTS).filter(
        F.col("table_name").isin(*existing_ids)
    )
    return with_new_ids(
        inserts.select("row_id", "table_name").distinct(), "new_id", existing_ids
    )
