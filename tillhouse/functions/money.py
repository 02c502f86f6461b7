"""Price and total expressions. Amounts are 64-bit integers in currency units, never floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_price(
    list_price_col: str = "original_price", discount_col: str = "discount"
) -> Column:
    """Apply a percentage discount to the list price.

    The shop prices in whole hundreds, so the list price is truncated first: 199 at 10% off is 90.
    """
    hundreds = F.call_function("div", F.col(list_price_col), F.lit(100))
    return hundreds * (100 - F.col(discount_col).cast("bigint"))


def line_value() -> Column:
    """Return the line total: `quantity` times `product_price`."""
    return F.col("quantity").cast("bigint") * F.col("product_price")


def strict_sum(amount_col: Column | str) -> Column:
    """Sum a column, returning null instead of a partial total if any value is null."""
    return F.when(F.count(amount_col) == F.count("*"), F.sum(amount_col))
