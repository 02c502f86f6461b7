"""Split the multi-table CDC log into per-table change feeds, and apply feeds to tables.

A feed has `seq`, `ts`, `op`, and the before and after row images as the structs `old` and `new`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ordered import SortOrder, numbered
from tillhouse.schema import CHANGES, DELIVERED, ROW_IMAGE, TABLES
from tillhouse.sources.store import DELETED


@dataclass(frozen=True)
class ImageSpec:
    """Columns and validation rules for one table's row images in the change log.

    Attributes:
        needed: Required non-key columns.
        optional: Nullable columns.
        ops: Operations allowed in the log.
        fixed_key: Whether an UPDATE must leave the key unchanged.
    """

    key: tuple[str, ...]
    needed: tuple[str, ...]
    optional: tuple[str, ...] = ()
    ops: tuple[str, ...] = ("INSERT", "UPDATE", "DELETE")
    fixed_key: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.key, *self.needed, *self.optional)


IMAGE_SPECS = {
    "orderlines": ImageSpec(TABLES["orderlines"].key, ("quantity",)),
    "cartlines": ImageSpec(TABLES["cartlines"].key, ("quantity",)),
    "orders": ImageSpec(
        TABLES["orders"].key,
        ("order_date", "payment_method"),
        optional=("customerid", "order_status"),
        fixed_key=True,
    ),
    "products": ImageSpec(
        TABLES["products"].key,
        ("discount", "original_price", "import_price"),
        ops=("UPDATE",),
        fixed_key=True,
    ),
}

# Columns that uniquely identify a row across these tables; see `with_row_id`.
ROW_ID_COLUMNS = ["first_id", "last_id", "table_name"]


def _image_column_path(side: str, column: str) -> str:
    """Return the log's column path for a field of the `old` or `new` image."""
    return f"{side}_row.{column}" if column in ROW_IMAGE.names else f"{side}_{column}"


def _well_formed_sql(table: str) -> str:
    spec = IMAGE_SPECS[table]

    def not_null_sql(side: str) -> str:
        return " AND ".join(
            f"{_image_column_path(side, c)} IS NOT NULL"
            for c in (*spec.key, *spec.needed)
        )

    conditions = [
        f"op IN ({', '.join(map(repr, spec.ops))})",
        f"(op = 'INSERT' OR {not_null_sql('old')})",
        f"(op = 'DELETE' OR {not_null_sql('new')})",
    ]
    if spec.fixed_key:
        conditions += [f"(op <> 'UPDATE' OR old_{c} <=> new_{c})" for c in spec.key]
    return " AND ".join(conditions)


def is_malformed() -> Column:
    """Return whether a log row has an unknown table, an unsupported operation or an invalid image."""
    cases = " ".join(
        f"WHEN '{table}' THEN {_well_formed_sql(table)}" for table in IMAGE_SPECS
    )
    return ~F.expr(f"CASE table_name {cases} ELSE false END")


def get_change_feed(change_log: DataFrame, table: str) -> DataFrame:
    """Return the well-formed changes for one table. Redelivered rows are not deduplicated."""

    def image_sql(side: str, null_for_op: str) -> str:
        values = ", ".join(
            f"{_image_column_path(side, c)} AS {c}" for c in IMAGE_SPECS[table].columns
        )
        return f"IF(op = '{null_for_op}', NULL, struct({values})) AS {side}"

    valid_changes = change_log.filter(F.col("table_name") == table).filter(
        _well_formed_sql(table)
    )
    return valid_changes.selectExpr(
        "seq", "ts", "op", image_sql("old", "INSERT"), image_sql("new", "DELETE")
    )


def to_change_log(
    feed: DataFrame, table: str, order_by: SortOrder, first_seq: int = 1
) -> DataFrame:
    """Convert a feed of `op`, `old` and `new` to the change log schema.

    Rows are sequenced by `order_by` and stamped with the current time.
    """
    columns = IMAGE_SPECS[table].columns

    def get_image_field(side: str, column: str) -> Column:
        return F.col(f"{side}.{column}") if column in columns else F.lit(None)

    log_columns = {
        "seq": F.col("seq") + (first_seq - 1),
        "ts": F.localtimestamp(),
        "received_at": F.localtimestamp(),
        "table_name": F.lit(table),
        "op": F.col("op"),
    }
    for side in ("old", "new"):
        log_columns |= {
            f"{side}_{c}": get_image_field(side, c)
            for c in ("orderid", "customerid", "productid")
        }
        row_image = F.struct(
            *[get_image_field(side, c).alias(c) for c in ROW_IMAGE.names]
        )
        log_columns[f"{side}_row"] = F.when(F.col(side).isNotNull(), row_image)
    return numbered(feed, "seq", order_by).select(
        [log_columns[c.name].cast(c.dataType).alias(c.name) for c in CHANGES.schema]
    )


def to_signed_rows(feed: DataFrame) -> DataFrame:
    """Flatten a feed to one row per image, with `seq`, `ts` and `sign` (-1 if old, +1 if new)."""
    images_sql = "array(named_struct('sign', -1L, 'image', old), named_struct('sign', 1L, 'image', new))"
    images = feed.selectExpr("seq", "ts", f"inline({images_sql})").filter(
        "image IS NOT NULL"
    )
    return images.select("seq", "ts", "sign", "image.*")


def with_row_id(df: DataFrame, table: str) -> DataFrame:
    """Add `ROW_ID_COLUMNS` so that rows from different tables can be processed together."""
    key = IMAGE_SPECS[table].key
    return df.withColumns(
        dict(zip(ROW_ID_COLUMNS, (F.col(key[0]), F.col(key[-1]), F.lit(table))))
    )


def last_writes(feed: DataFrame, table: str) -> DataFrame:
    """Return the latest image for each key in the feed, with its `last_seq` and `deleted` flag.

    Each change is treated as a delete of its old key followed by an upsert of its new key. Only the
    last event per key matters, so updates that change the key need no special handling.
    """
    spec = IMAGE_SPECS[table]
    value_columns = (*spec.needed, *spec.optional)
    latest = F.max(F.struct("seq", "sign", *value_columns)).alias("last")
    return (
        to_signed_rows(feed)
        .groupBy(*spec.key)
        .agg(latest)
        .selectExpr(
            *spec.key,
            *[f"last.{column}" for column in value_columns],
            "last.seq AS last_seq",
            f"last.sign < 0 AS {DELETED}",
        )
    )


def apply_last_writes(target: DataFrame, writes: DataFrame, table: str) -> DataFrame:
    """Merge the upserts and deletes from `last_writes` into `target`.

    Only columns present in `writes` are kept. `last_seq` is null for unchanged rows that had none.
    """
    upserts = writes.filter(~F.col(DELETED)).drop(DELETED)
    unchanged = target.join(writes, list(IMAGE_SPECS[table].key), "left_anti")
    output_columns = [
        name for name in (*target.columns, "last_seq") if name in upserts.columns
    ]
    return union_by_name([unchanged, upserts]).select(*dict.fromkeys(output_columns))


def is_delivery() -> Column:
    """Return whether a change in the orders feed is a status transition to `delivered`.

    An order inserted as already delivered has no such transition, so it earns no credit.
    """
    transition_sql = (
        f"new.order_status <=> '{DELIVERED}' AND NOT old.order_status <=> '{DELIVERED}'"
    )
    return F.expr(f"op = 'UPDATE' AND {transition_sql}")


def get_deliveries(orders_feed: DataFrame) -> DataFrame:
    """Return each delivery's `seq` and `orderid`, with the `customerid` from its before image."""
    return orders_feed.filter(is_delivery()).select(
        "seq", "old.orderid", "old.customerid"
    )
