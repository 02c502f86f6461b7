"""Filter an export to the rows that satisfy every constraint."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import constraints
from tillhouse.operators.constraints import (
    DUPLICATE,
    UNVERIFIED,
    reject_where,
    raw_column_name,
)
from tillhouse.operators.derive import with_purchased_date
from tillhouse.operators.joins import union_by_name
from tillhouse.parallel import map_concurrently
from tillhouse.schema import FEEDBACK, TABLES
from tillhouse.shop import Shop
from tillhouse.sources.scratch import materialize

# Each table is validated against the accepted rows of the preceding tiers.
_DEPENDENCY_TIERS = (
    ("categories", "customers"),
    ("products", "orders"),
    ("orderlines", "cartlines"),
    ("feedback",),
)
_VALIDATION_COLUMNS = ("outcome", "rule", "row")


def validate_export(spark: SparkSession, export: Shop) -> tuple[Shop, DataFrame]:
    """Split an export into a shop of valid rows and a DataFrame of rejected rows.

    Rejections cascade: children of a rejected row are treated as orphans. Rows that share a primary
    key are all rejected, since there is no way to tell which is correct. The rejects have
    `table_name`, `outcome`, `rule`, and the `row` as JSON with secret fields omitted.
    """
    shop = export
    rejects = []
    tables_with_duplicates = _tables_with_duplicate_keys(export)
    for tier in _DEPENDENCY_TIERS:
        for name, df in zip(
            tier,
            map_concurrently(
                spark, partial(_validate_table, shop, tables_with_duplicates), tier
            ),
        ):
            shop = shop.replacing(
                **{name: df.filter("outcome IS NULL").drop(*_VALIDATION_COLUMNS)}
            )
            rejected = df.filter("outcome IS NOT NULL")
            rejects.append(
                rejected.select(F.lit(name).alias("table_name"), *_VALIDATION_COLUMNS)
            )
    return shop, union_by_name(rejects)


def _tables_with_duplicate_keys(export: Shop) -> list[str]:
    """List tables with duplicate primary keys (usually none), so the others can skip a join."""
    keys = union_by_name(
        export.table(name).selectExpr(
            f"'{name}' AS name", f"{t.key[0]} AS a", f"{t.key[-1]} AS b"
        )
        for name, t in TABLES.items()
    )
    return (
        constraints.find_duplicate_keys(keys, keys.columns)
        .agg(F.collect_set("name"))
        .first()[0]
    )


def _validate_table(shop: Shop, repeats: list[str], name: str) -> DataFrame:
    table = TABLES[name]
    df = constraints.validate_rows(shop.table(name), table)
    if name in repeats:
        duplicate_keys = constraints.find_duplicate_keys(shop.table(name), table.key)
        df = constraints.reject_matches(df, duplicate_keys, DUPLICATE, "key")
    df = constraints.reject_orphans(df, table, shop)
    if table is FEEDBACK:
        df = with_purchased_date(df, shop.orders, shop.orderlines)
        df = reject_where(
            df, F.col("purchased_date").isNull(), UNVERIFIED, "purchased_date"
        )

    raw_columns = [
        F.col(raw_column_name(f.name)).alias(f.name)
        for f in table.exported
        if not f.secret
    ]
    rejected_json = F.when(
        F.col("outcome").isNotNull(), F.to_json(F.struct(*raw_columns))
    )
    output_columns = [field.name for field in table.fields if field.name in df.columns]
    return materialize(
        df.withColumn("row", rejected_json).select(
            *output_columns, *_VALIDATION_COLUMNS
        )
    )
