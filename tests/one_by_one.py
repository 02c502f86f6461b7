"""In-memory, row-by-row reference implementations of the order-dependent jobs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tillhouse.schema import (
    BIGINT,
    DATE,
    SENT_DATE_PLACEHOLDER,
    INT,
    SMALLINT,
    TABLES,
    TEXT,
    Field,
)

_BITS = {SMALLINT: 15, INT: 31, BIGINT: 63}
_ALLOWED_VALUES = {
    "gender": ("F", "M"),
    "cart_count": range(2**63),
    "discount": range(100),
    "order_status": ("new order", "order placed", "in transit", "delivered"),
    "payment_method": ("COD", "bank transfer"),
    "quantity": range(1, 2**31),
    "rate": range(1, 6),
    "media1": ("image", "video"),
    "media2": ("image", "video"),
}


class RowRejectedError(Exception):
    """Raised when a row fails validation. The message is the rejection reason."""


def deduplicate_and_sort(log: list[dict], id_column: str) -> list[dict]:
    return [row for _, row in sorted({row[id_column]: row for row in log}.items())]


def fit(field: Field, value):
    if value is None or isinstance(value, (date, Decimal)):
        return value
    if field.type == TEXT:
        if len(value.rstrip(" ")) <= field.limit:
            return value[: field.limit]
        raise RowRejectedError("type")
    text = str(value).strip(" ")
    if field.type == DATE:
        try:
            return date(
                *map(
                    int,
                    re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text).groups(),
                )
            )
        except (AttributeError, ValueError):
            raise RowRejectedError("type") from None
    if field.type in _BITS:
        bound = 2 ** _BITS[field.type]
        if re.fullmatch(r"[-+]?[0-9]+", text) and -bound <= int(text) < bound:
            return int(text)
    elif re.fullmatch(r"[-+]?[0-9]+(\.[0-9]+)?", text):
        if abs(rounded := Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)) < 100:
            return rounded
    raise RowRejectedError("type")


def get_insert_values(row: dict) -> dict:
    """Return the uncast column values of an insert log row, with defaults applied."""
    cells = {cell["col"]: cell["val"] for cell in reversed(row["cells"] or []) if cell}
    values = {}
    for field in TABLES[row["table_name"]].writable:
        default = (
            row["ts"].date()
            if field.default == SENT_DATE_PLACEHOLDER
            else field.default
        )
        values[field.name] = (
            row[field.name] if field.parent else cells.get(field.name, default)
        )
    return values


def cast_values(table: str, values: dict) -> dict:
    return {name: fit(TABLES[table][name], value) for name, value in values.items()}


def check_constraints(table: str, row: dict) -> None:
    if any(
        value is None and TABLES[table][name].required for name, value in row.items()
    ):
        raise RowRejectedError("not_null")
    for name, allowed in _ALLOWED_VALUES.items():
        if row.get(name) is not None and row[name] not in allowed:
            raise RowRejectedError("check")
    if table == "products" and row["original_price"] <= row["import_price"]:
        raise RowRejectedError("check")


def get_primary_key(table: str, row: dict) -> tuple:
    return tuple(row[name] for name in TABLES[table].key)


def change_password(account: dict | None, request: dict) -> str:
    if None in (request["username"], request["old_password"], request["new_password"]):
        return "skipped"
    if not account or account["password"] != request["old_password"]:
        return "mismatch"
    if len(request["new_password"].rstrip(" ")) > 50:
        return "too_long"
    account["password"] = request["new_password"][:50]
    return "updated"


def guarded_update(data: dict) -> tuple[list[tuple], list[tuple]]:
    """Return the outcome of each password request and each customer's final password."""
    accounts = {row["username"]: dict(row) for row in data["customers"]}
    outcomes = [
        (
            row["request_id"],
            row["username"],
            change_password(accounts.get(row["username"]), row),
        )
        for row in deduplicate_and_sort(data["passwords"], "request_id")
    ]
    return outcomes, sorted(
        (row["customerid"], row["password"]) for row in accounts.values()
    )


def validated_load(data: dict) -> tuple[list[tuple], list[tuple]]:
    """Return a summary of each order line insert statement and the final order line keys."""
    existing_keys = {get_primary_key("orderlines", row) for row in data["orderlines"]}
    order_ids = {row["orderid"] for row in data["orders"]}
    product_ids = {row["productid"] for row in data["products"]}
    rows_by_statement = defaultdict(list)
    for row in deduplicate_and_sort(data["inserts"], "row_id"):
        if row["table_name"] == "orderlines":
            rows_by_statement[row["statement_id"]].append(get_insert_values(row))

    def is_invalid(row: dict, key_counts: Counter) -> bool:
        try:
            check_constraints("orderlines", cast_values("orderlines", row))
        except RowRejectedError:
            return True
        key = get_primary_key("orderlines", row)
        return (
            key[0] not in order_ids
            or key[1] not in product_ids
            or key in existing_keys
            or key_counts[key] > 1
        )

    summaries = []
    for statement_id, rows in sorted(rows_by_statement.items()):
        key_counts = Counter(get_primary_key("orderlines", row) for row in rows)
        invalid_count = sum(is_invalid(row, key_counts) for row in rows)
        summaries.append((statement_id, len(rows), invalid_count, not invalid_count))
        if not invalid_count:
            existing_keys.update(key_counts)
    return summaries, sorted(existing_keys)


def linked_accounts(customers: list[dict]) -> list[tuple]:
    groups = {row["customerid"]: {row["customerid"]} for row in customers}
    customer_by_contact = {}
    for row in customers:
        for contact in (("phone", row["phone"]), ("account", row["bank_account"])):
            if contact[1] and contact != ("phone", "0000000000"):
                first_customer_id = customer_by_contact.setdefault(
                    contact, row["customerid"]
                )
                merged = groups[row["customerid"]] | groups[first_customer_id]
                groups |= dict.fromkeys(merged, merged)
    return sorted((member, min(group), len(group)) for member, group in groups.items())
