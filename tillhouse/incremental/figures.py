"""Propagate inserts and deletes on a stored shop's current state to its dependent aggregates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.incremental.base import apply_deltas_to_stored_rows
from tillhouse.operators import movements
from tillhouse.operators.derive import get_priced_lines
from tillhouse.parallel import map_concurrently
from tillhouse.schema import CARTLINES, ORDERLINES, TABLES, Table
from tillhouse.shop import Shop
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store, Upsert


@dataclass(frozen=True)
class UpsertWithBeforeImage(Upsert):
    """An upsert that also holds each row's key and previous derived values in `before`."""

    before: DataFrame


def compute_line_deltas(
    shop: Shop, table: Table, signed_rows: DataFrame
) -> dict[str, DataFrame]:
    """Compute aggregate deltas by parent table from rows with a `sign`, at current prices."""
    if table is CARTLINES:
        return {"customers": movements.compute_cart_deltas(signed_rows)}
    if table is ORDERLINES:
        priced = get_priced_lines(signed_rows, shop.products)
        return {
            "products": movements.compute_stock_deltas(signed_rows),
            "orders": movements.compute_order_deltas(priced),
        }
    return {}


def build_aggregate_writes(
    store: Store, deltas: Mapping[str, DataFrame], with_before: bool = False
) -> list[Upsert]:
    """Build upserts that apply deltas to stored aggregates. Other aggregates are derived on demand.

    Args:
        with_before: Return an `UpsertWithBeforeImage` per table, which must have all its derived
            columns. The before and after images come from one table read and are cheap to reread.
    """

    def build_upsert(name: str) -> Upsert:
        key = TABLES[name].key
        if not with_before:
            return Upsert(
                name, apply_deltas_to_stored_rows(store, name, deltas[name], key), key
            )
        derived_columns = [field.name for field in TABLES[name].derived]
        rows = materialize(
            apply_deltas_to_stored_rows(
                store, name, deltas[name], key, remember=derived_columns
            )
        )
        return UpsertWithBeforeImage(
            name, rows.drop("before"), key, rows.select(*key, "before.*")
        )

    stored_tables = [
        n
        for n in deltas
        if n in store and set(deltas[n].columns) <= set(store.columns(n))
    ]
    return map_concurrently(store.spark, build_upsert, stored_tables)
