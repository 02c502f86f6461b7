"""Read exported tables with their declared schemas and write read-optimized snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_month
from tillhouse.operators.joins import union_by_name
from tillhouse.parallel import map_concurrently
from tillhouse.schema import TABLES, TEXT, Table
from tillhouse.shop import Shop, replace_with_read_layout
from tillhouse.sources.store import Store

PRICE_BAND_WIDTH = 1_000_000


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Compute each exported column's row count, null count and max string length in one scan."""
    profile_exprs = ", ".join(f"""named_struct(
            'table_name', '{table.name}',
            'column_name', '{field.name}',
            'row_count', count(*),
            'null_count', count(*) - count({field.name}),
            'max_length', {f"max(char_length({field.name}))" if field.type == TEXT else "int(NULL)"}
        )""" for field in table.exported)
    return df.selectExpr(f"array({profile_exprs}) AS profiles").select(
        F.inline("profiles")
    )


def typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seven tables with their declared schemas and profile every exported column.

    Raises:
        SchemaMismatch: a column is missing or has an incompatible type.
    """
    shop = Shop.open(spark, data_dir, verify=True)

    def profile_table(table: Table) -> DataFrame:
        return profile_columns(shop.table(table.name), table)

    return union_by_name(map_concurrently(spark, profile_table, TABLES.values()))


def write_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write orders partitioned by month and products sorted by price, then summarize the output.

    Returns the row count and id range of every order month and of every price band.
    """
    shop = Shop.open(spark, data_dir, verify=True)
    store = Store.for_job(spark, out_dir, "write_snapshot")
    store.commit(
        replace_with_read_layout("orders", shop.orders),
        replace_with_read_layout("products", shop.products),
    )

    def summarize_table(table_name: str, slice_id: Column) -> DataFrame:
        id_col = TABLES[table_name].generated_id
        return (
            store.read(table_name)
            .groupBy(F.lit(table_name).alias("table_name"), slice_id.alias("slice_id"))
            .agg(
                F.count("*").alias("row_count"),
                F.min(id_col).alias("min_id"),
                F.max(id_col).alias("max_id"),
            )
        )

    orders_summary = summarize_table("orders", year_month("order_date").cast("bigint"))
    return orders_summary.union(
        summarize_table("products", F.expr(f"product_price div {PRICE_BAND_WIDTH}"))
    )
