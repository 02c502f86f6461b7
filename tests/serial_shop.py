"""In-memory reference model that loads a shop snapshot row by row and enforces all constraints."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from decimal import Decimal

from tests.one_by_one import (
    RowRejectedError,
    check_constraints,
    get_primary_key,
    cast_values,
)
from tillhouse.schema import TABLES


class SerialShop:
    """Shop state initialized from valid snapshot rows. `rows` indexes each table by primary key."""

    def __init__(self, data: dict) -> None:
        self.data = data
        self.rows = {name: {} for name in TABLES}
        for table in TABLES:
            for row in data[table]:
                with suppress(RowRejectedError):
                    self.insert(table, row)
        for order in self.rows["orders"].values():
            if order["order_status"] == "delivered":
                self.add(
                    "customers", order["customerid"], total_paid=order["order_price"]
                )

    def insert(self, table: str, values: dict) -> None:
        values = cast_values(table, values)
        if table == "feedback":
            values["purchased_date"] = self.first_purchase(values)
        check_constraints(table, values)
        row = self.with_first_figures(table, values)
        self.check_keys(table, row)
        self.rows[table][get_primary_key(table, row)] = row
        self.update_figures(table, row)

    def check_keys(self, table: str, row: dict) -> None:
        if get_primary_key(table, row) in self.rows[table]:
            raise RowRejectedError("duplicate")
        if table == "customers" and self.account(row["username"]):
            raise RowRejectedError("duplicate")
        for field in TABLES[table].foreign_keys:
            parent_id = row[field.name]
            if parent_id is not None and (parent_id,) not in self.rows[field.parent]:
                raise RowRejectedError("foreign_key")

    def update_figures(self, table: str, row: dict) -> None:
        if table == "products":
            price_in_hundreds = int(Decimal(row["original_price"]) // 100)
            row["product_price"] = price_in_hundreds * (100 - row["discount"])
        if table == "cartlines":
            self.add("customers", row["customerid"], cart_count=1)
        if table == "orderlines":
            quantity = row["quantity"]
            price = self.rows["products"][(row["productid"],)]["product_price"]
            self.add("products", row["productid"], total_sale=quantity, stock=-quantity)
            self.add(
                "orders", row["orderid"], order_price=quantity * price, order_count=1
            )

    def add(self, table: str, row_id: int | None, **deltas: int) -> None:
        if row := self.rows[table].get((row_id,)):
            updates = {
                name: row[name] + delta
                for name, delta in deltas.items()
                if row[name] is not None
            }
            self.rows[table][(row_id,)] = row | updates

    def account(self, username: str | None) -> dict | None:
        return next(
            (c for c in self.rows["customers"].values() if c["username"] == username),
            None,
        )

    @staticmethod
    def with_first_figures(table: str, values: dict) -> dict:
        row = values | {
            field.name: 0 for field in TABLES[table].derived if field.default
        }
        if table == "products":
            row["opening_stock"] = row["stock"] = values.get(
                "opening_stock", values.get("stock")
            )
        return row

    def first_purchase(self, review: dict) -> date:
        purchase_dates = [
            order["order_date"]
            for order in self.rows["orders"].values()
            if order["customerid"] is not None
            and (order["customerid"], order["order_status"])
            == (review["customerid"], "delivered")
            and (order["orderid"], review["productid"]) in self.rows["orderlines"]
        ]
        if not purchase_dates:
            raise RowRejectedError("unverified")
        return min(purchase_dates)
