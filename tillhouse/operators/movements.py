"""Incrementally update stored sums from a batch of changes, without reading unchanged child rows.

Changes are represented as signed rows, with weight -1 for the old row and +1 for the new one, so
all change types update a sum the same way (Gupta, Mumick and Subrahmanian, "Maintaining views
incrementally", SIGMOD 1993). Changing a line's product, quantity or order needs no special case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import strict_sum


def signed_units() -> Column:
    """Return a signed line's quantity delta: positive for added units, negative for removed."""
    return F.col("sign") * F.col("quantity")


def signed_value() -> Column:
    """Return the signed quantity multiplied by `product_price`."""
    return signed_units() * F.col("product_price")


def sum_deltas(
    changes: DataFrame, key: Sequence[str], **delta_exprs: Column | str
) -> DataFrame:
    """Sum each delta expression per key. A sum is null if any of its inputs is null."""
    agg_exprs = [strict_sum(expr).alias(name) for name, expr in delta_exprs.items()]
    return changes.groupBy(*key).agg(*agg_exprs)


def compute_stock_deltas(signed_lines: DataFrame) -> DataFrame:
    """Compute `total_sale` and `stock` deltas per product from signed order lines."""
    return sum_deltas(
        signed_lines, ["productid"], total_sale=signed_units(), stock=-signed_units()
    )


def compute_order_deltas(signed_lines: DataFrame) -> DataFrame:
    """Compute price and line count deltas per order from signed lines with a `product_price`."""
    return sum_deltas(
        signed_lines, ["orderid"], order_price=signed_value(), order_count="sign"
    )


def compute_cart_deltas(signed_lines: DataFrame) -> DataFrame:
    """Compute the `cart_count` delta per customer from signed cart lines."""
    return sum_deltas(signed_lines, ["customerid"], cart_count="sign")


def apply_deltas(
    table: DataFrame, deltas: DataFrame, key: Sequence[str], upsert: bool = False
) -> DataFrame:
    """Add `deltas` to the matching rows of `table` and return only the affected rows.

    Args:
        deltas: one row per key, with deltas for a subset of the table's columns.
        upsert: initialize keys missing from the table at 0 instead of ignoring them.
    """
    key = list(key)
    delta_cols = [name for name in deltas.columns if name not in key]
    joined = deltas.select(*key, F.struct(*delta_cols).alias("_by")).join(
        table.withColumn("_stored", F.lit(True)), key, "left" if upsert else "inner"
    )
    updated_cols = {
        name: F.when(F.col("_stored"), F.col(name)).otherwise(0) + F.col("_by")[name]
        for name in delta_cols
    }
    return joined.withColumns(updated_cols).select(table.columns)
