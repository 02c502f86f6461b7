"""Access to a shop's seven tables, with derived columns computed on demand."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import derive
from tillhouse.schema import TABLES
from tillhouse.sources.readers import read_export
from tillhouse.sources.store import Replace, Store, Write

# Owner name for stores whose tables are maintained together as one consistent shop.
SHOP = "shop"


def replace_with_read_layout(name: str, df: DataFrame) -> Replace:
    """Build a read-optimized overwrite: partition orders by month, sort products by sale price."""
    if name == "orders":
        return Replace(name, df, monthly_by="order_date")
    if name == "products" and "product_price" in df.columns:
        return Replace(name, df, sorted_by=("product_price", "productid"))
    return Replace(name, df)


def replace_with_update_layout(name: str, df: DataFrame) -> Replace:
    """Build an overwrite that also range-partitions large tables by id, for per-batch pruning."""
    if name in ("categories", "products"):
        return replace_with_read_layout(name, df)
    return replace(replace_with_read_layout(name, df), ranged_by=TABLES[name].key[0])


class Shop:
    """A lazily loaded view of the shop's tables.

    Derived columns are read from the table when present and computed otherwise, so the same code
    runs on a raw export and, more cheaply, on a shop that has been built.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Shop:
        """Create a shop from DataFrames keyed by table name."""
        return cls(tables.__getitem__)

    @classmethod
    def open(
        cls, spark: SparkSession, source: str | Shop, verify: bool = False
    ) -> Shop:
        """Open the shop in `source`, a directory containing an export or a job's output.

        An existing `Shop` is returned unchanged, so several jobs can share one snapshot.

        Args:
            verify: validate each exported table's files against its declared schema first.
        """
        if isinstance(source, Shop):
            return source
        export = cls(lambda name: read_export(spark, source, TABLES[name], verify))
        return export.overlaid(Store(spark, source))

    def overlaid(self, store: Store, near: DataFrame | None = None) -> Shop:
        """Return a shop that reads tables from `store`, falling back to this shop's tables.

        Args:
            near: lookup ids for partition pruning. A table range-partitioned by one of these
                columns is pruned to the matching ranges, so it must not be used to compute totals.
        """
        return Shop(
            lambda name: (
                store.read(name, near=near) if name in store else self._open_table(name)
            )
        )

    def replacing(self, **tables: DataFrame) -> Shop:
        """Return a copy of this shop with the given tables replaced."""
        return Shop(
            lambda name: tables[name] if name in tables else self._open_table(name)
        )

    def without_derived(self) -> Shop:
        """Return a shop without stored derived columns, so they are recomputed on demand."""
        return Shop(
            lambda name: self._open_table(name).select(TABLES[name].export_schema.names)
        )

    def imported(
        self, store: Store, *extra_writes: Write, **derived: Sequence[str]
    ) -> Shop:
        """Ensure the store contains the named tables with the given derived columns.

        Writes only `extra_writes` and tables that are absent or lack a column, so a job does a full
        load on its first run and incremental writes afterwards. Returns the store-backed shop.
        """
        missing_tables = [
            name
            for name, columns in derived.items()
            if name not in store or not set(columns) <= set(store.columns(name))
        ]
        # total_paid is aggregated from order totals; stage those first to avoid recomputing them.
        deferred_tables = [
            name for name in missing_tables if "total_paid" in derived[name]
        ]

        def build_writes(names: Iterable[str]) -> list[Replace]:
            shop = self.overlaid(store)
            return [
                replace_with_update_layout(name, shop.table(name, *derived[name]))
                for name in names
            ]

        if missing_tables or extra_writes:
            store.stage(
                *build_writes(
                    name for name in missing_tables if name not in deferred_tables
                ),
                *extra_writes,
            )
            store.commit(*build_writes(deferred_tables))
        return self.overlaid(store)

    def table(self, name: str, *derived: str) -> DataFrame:
        """Return a table with at least the given derived columns."""
        df = self._open_table(name)
        for column in derived:
            if column not in df.columns:
                df = self._derive(df, column)
        return df

    def complete(self, name: str) -> DataFrame:
        """Return a table with all of its columns, in schema order."""
        table_spec = TABLES[name]
        df = self.table(name, *[field.name for field in table_spec.derived])
        return df.select([field.name for field in table_spec.fields])

    def _derive(self, df: DataFrame, column: str) -> DataFrame:
        match column:
            case "product_price":
                return derive.with_sale_price(df)
            case "total_sale" | "stock":
                return derive.with_sales_and_stock(df, self.orderlines)
            case "order_price" | "order_count":
                return derive.with_order_totals(df, self.orderlines, self.products)
            case "cart_count":
                return derive.with_cart_count(df, self.cartlines)
            case "total_paid":
                return derive.with_total_paid(df, self.totalled_orders)
            case "purchased_date":
                return derive.with_purchased_date(df, self.orders, self.orderlines)
        raise KeyError(f"'{column}' is not a derived column")

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def products(self) -> DataFrame:
        """Products with their sale price, which is cheap to compute."""
        return self.table("products", "product_price")

    @property
    def stocked_products(self) -> DataFrame:
        """Products with sale price, units sold and stock."""
        return self.table("products", "product_price", "total_sale", "stock")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def totalled_orders(self) -> DataFrame:
        """Orders with their total price and line count."""
        return self.table("orders", "order_price", "order_count")

    @property
    def orderlines(self) -> DataFrame:
        return self.table("orderlines")

    @property
    def cartlines(self) -> DataFrame:
        return self.table("cartlines")

    @property
    def feedback(self) -> DataFrame:
        return self.table("feedback")
