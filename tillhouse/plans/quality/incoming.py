"""Validate the rows of the insert log, for all seven tables in one scan.

Unlike a load, which stops at a row's first violation, these jobs report every violation. Resent
rows are deduplicated after validation, when there is little data left to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import constraints
from tillhouse.operators.inserts import parse_inserts
from tillhouse.operators.joins import union_by_name
from tillhouse.parallel import map_concurrently
from tillhouse.schema import INSERTS, TABLES, Table
from tillhouse.shop import Shop
from tillhouse.sources.readers import read_log


def _report_violations(
    spark: SparkSession, data_dir: str, constraint_type: str, *columns: str
) -> DataFrame:
    incoming = parse_inserts(read_log(spark, data_dir, INSERTS), *TABLES.values())
    return (
        constraints.find_violations(incoming, constraint_type, *TABLES.values())
        .selectExpr(*columns)
        .distinct()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NOT NULL violations in incoming rows after defaults are applied."""
    columns = ("row_id", "rule AS column_name", "table_name")
    return _report_violations(spark, data_dir, constraints.NOT_NULL, *columns)


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that are too long or invalid for their column's numeric or date type."""
    columns = ("row_id", "rule AS column_name", "table_name", "problem")
    return _report_violations(spark, data_dir, constraints.TYPE, *columns)


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CHECK constraint violations in incoming rows, ignoring nulls and type mismatches."""
    return _report_violations(
        spark, data_dir, constraints.CHECK, "row_id", "rule", "table_name"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming usernames and keys that duplicate those of other incoming or stored rows."""
    shop = Shop.open(spark, data_dir)
    inserts = read_log(spark, data_dir, INSERTS)

    def find_conflicts(table: Table) -> DataFrame:
        incoming = parse_inserts(inserts, table)
        conflicts = constraints.find_key_conflicts(
            incoming, shop.table(table.name), table.unique
        )
        return conflicts.select(F.lit(table.name).alias("table_name"), "*")

    return union_by_name(
        map_concurrently(
            spark, find_conflicts, [t for t in TABLES.values() if t.unique]
        )
    )
