"""Helpers for building small test datasets. All names, accounts and passwords are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schema

BASE_TIMESTAMP = datetime(2023, 7, 1)

LOGS = {
    "changes": schema.CHANGES,
    "inserts": schema.INSERTS,
    "submissions": schema.SUBMISSIONS,
    "calls": schema.CALLS,
    "passwords": schema.PASSWORD_REQUESTS,
}
FILES = {
    **{
        name: (f"shop_{name}", table.export_schema)
        for name, table in schema.TABLES.items()
    },
    **{name: (log.name, log.schema) for name, log in LOGS.items()},
}


def get_table_path(data_dir, table: str) -> Path:
    return Path(data_dir) / f"{FILES[table][0]}.parquet"


def add_file(data_dir, table: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table or log so streams never read a partial file."""
    table_dir = get_table_path(data_dir, table)
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(FILES[table][1]))
    filename = f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table, table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Write the given rows to `data_dir` and return its path. Omitted tables and logs are empty."""
    assert set(tables) <= set(FILES)
    for name in FILES:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_tables(data_dir) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(get_table_path(data_dir, name)).to_pylist()
        for name in FILES
    }


def create_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    struct = StructType.fromDDL(schema_ddl)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_category(categoryid: int, name: str = "Laptop") -> dict:
    return {"categoryid": categoryid, "category_name": name}


def make_product(productid: int, price: int = 1000, **overrides) -> dict:
    return {
        "productid": productid,
        "categoryid": 1,
        "product_name": f"Item {productid}",
        "discount": 0,
        "original_price": price,
        "import_price": price // 2,
        "opening_stock": 100,
        **overrides,
    }


def make_customer(customerid: int, **overrides) -> dict:
    return {
        "customerid": customerid,
        "first_name": "First",
        "last_name": f"Last{customerid}",
        "address": "1 Test Row",
        "phone": f"{customerid + 100:010d}",
        "username": f"user{customerid}",
        "password": "token-a",
        **overrides,
    }


def make_order(
    orderid: int,
    customerid: int | None = 1,
    status: str | None = "delivered",
    **overrides,
) -> dict:
    return {
        "orderid": orderid,
        "customerid": customerid,
        "order_date": date(2023, 5, 10),
        "order_status": status,
        "payment_method": "COD",
        **overrides,
    }


def make_order_line(orderid: int, productid: int, quantity: int = 1) -> dict:
    return {"orderid": orderid, "productid": productid, "quantity": quantity}


def make_cart_line(customerid: int, productid: int, quantity: int = 1) -> dict:
    return {"customerid": customerid, "productid": productid, "quantity": quantity}


def make_review(customerid: int, productid: int, rate: int = 5, **overrides) -> dict:
    return {"customerid": customerid, "productid": productid, "rate": rate, **overrides}


def at_minute(minutes: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def make_change(
    seq: int, table: str, old: dict | None = None, new: dict | None = None, **overrides
) -> dict:
    """Build a change log row. By default, derive `op` from the row images and timestamps from `seq`."""
    op = "UPDATE" if old and new else "INSERT" if new else "DELETE"
    row = {
        "seq": seq,
        "ts": at_minute(seq),
        "received_at": at_minute(seq),
        "table_name": table,
        "op": op,
    }
    for prefix, image in (("old", old), ("new", new)):
        if image:
            row |= {
                f"{prefix}_{name}": image.get(name)
                for name in ("orderid", "customerid", "productid")
            }
            row[f"{prefix}_row"] = {
                name: image.get(name) for name in schema.ROW_IMAGE.names
            }
    return row | overrides


def insert(row_id: int, table: str, statement_id: int | None = None, **values) -> dict:
    """Build an insert log row with IDs in top-level columns and all other values in `cells`."""
    ids = {
        name: value
        for name, value in values.items()
        if name in schema.INSERTS.schema.names
    }
    cells = [
        {"col": name, "val": value} for name, value in values.items() if name not in ids
    ]
    statement = row_id if statement_id is None else statement_id
    envelope = {"row_id": row_id, "statement_id": statement, "ts": at_minute(statement)}
    return {**envelope, "table_name": table, "cells": cells, **ids}


def make_submission(submission_id: int, op: str, values: dict) -> dict:
    return {
        "submission_id": submission_id,
        "ts": at_minute(submission_id),
        "op": op,
        **values,
    }


def make_call(call_id: int, function_name: str, argument: str | int | None) -> dict:
    column = "arg_orderid" if isinstance(argument, int) else "arg_text"
    return {
        "call_id": call_id,
        "ts": at_minute(call_id),
        "function_name": function_name,
        column: argument,
    }


def make_password_request(
    request_id: int, username: str | None, old: str | None, new: str | None
) -> dict:
    passwords = {"old_password": old, "new_password": new}
    return {
        "request_id": request_id,
        "ts": at_minute(request_id),
        "username": username,
        **passwords,
    }
