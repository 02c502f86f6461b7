"""Audit the change log against its initial snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import changes
from tillhouse.operators.changes import IMAGE_SPECS, ROW_ID_COLUMNS
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ordered import previous_non_null, with_running_aggregates
from tillhouse.schema import CHANGES
from tillhouse.shop import Shop
from tillhouse.sources.readers import read_log
from tillhouse.sources.scratch import materialize


def audit_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost and malformed changes by comparing each change with its target row.

    Reports the first problem that applies: the change is `malformed`, targets a `missing_row`, has
    a `stale_image` of its row, or collides with an existing key (`key_taken`). Well-formed changes
    are applied regardless, so a key's state is determined by its preceding event alone.
    """
    shop = Shop.open(spark, data_dir)
    log = read_log(spark, data_dir, CHANGES)

    feeds = {table: changes.get_change_feed(log, table) for table in IMAGE_SPECS}
    change_events = union_by_name(
        _to_audit_events(changes.to_signed_rows(feed), table)
        for table, feed in feeds.items()
    )
    change_events = materialize(change_events.distinct())

    def get_snapshot_events(table: str) -> DataFrame:
        key = list(IMAGE_SPECS[table].key)
        changed_keys = (
            change_events.filter(F.col("table_name") == table)
            .select(ROW_ID_COLUMNS[: len(key)])
            .toDF(*key)
        )
        snapshot_rows = shop.table(table).join(
            changed_keys.distinct(), key, "left_semi"
        )
        return _to_audit_events(
            snapshot_rows.selectExpr("*", "NULL AS seq", "1 AS sign"), table
        )

    all_events = union_by_name([change_events, *map(get_snapshot_events, IMAGE_SPECS)])
    previous_image = previous_non_null(F.expr("IF(sign > 0, image, '')"))
    problem = F.expr("""CASE
            WHEN sign < 0 AND coalesce(held, '') = '' THEN 'missing_row'
            WHEN sign < 0 AND held <> image THEN 'stale_image'
            WHEN sign > 0 AND held <> '' THEN 'key_taken'
        END""")
    violations = (
        with_running_aggregates(
            all_events, ROW_ID_COLUMNS, ["seq", "sign"], held=previous_image
        )
        .withColumn("problem", problem)
        .dropna(subset="problem")
        .groupBy("seq", "table_name")
        .agg(F.min_by("problem", "sign").alias("problem"))
    )
    malformed = log.filter(changes.is_malformed()).select(
        "seq", "table_name", F.lit("malformed")
    )
    return violations.union(malformed.distinct())


def _to_audit_events(signed_rows: DataFrame, table: str) -> DataFrame:
    """Convert any table's signed rows to a common schema: a two-id key and a JSON row image."""
    image_spec = IMAGE_SPECS[table]
    values_sql = ", ".join(
        f"string({name})" for name in (*image_spec.needed, *image_spec.optional)
    )
    keyed_rows = changes.with_row_id(signed_rows, table)
    return keyed_rows.selectExpr(
        *ROW_ID_COLUMNS, "seq", "sign", f"to_json(array({values_sql})) AS image"
    )
