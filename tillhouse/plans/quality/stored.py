"""Check the referential integrity of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import constraints
from tillhouse.operators.joins import union_by_name
from tillhouse.schema import TABLES
from tillhouse.shop import Shop


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows whose category, customer, order or product does not exist."""
    shop = Shop.open(spark, data_dir)
    child_tables = [table for table in TABLES.values() if table.foreign_keys]
    return union_by_name(
        constraints.find_orphans(shop, table) for table in child_tables
    )


def check_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that cannot be deleted or re-keyed, and the tables that reference them.

    No foreign key cascades, so a single child row of any status blocks the change.
    """
    shop = Shop.open(spark, data_dir)
    parent_tables = [
        table for table in TABLES.values() if constraints.get_child_tables(table)
    ]
    return union_by_name(
        constraints.count_blocking_references(shop, table) for table in parent_tables
    )
