"""Tests for casting strings to field types and for the constraint operators on plain DataFrames."""

from __future__ import annotations

from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.making import (
    make_customer,
    create_df,
    make_order,
    get_table_path,
    write_tables,
)
from tests.one_by_one import RowRejectedError, fit
from tillhouse import Shop, jobs
from tillhouse.functions.fitting import cast_to_field_sql
from tillhouse.operators import constraints
from tillhouse.schema import CUSTOMERS, ORDERLINES, PRODUCTS
from tillhouse.sources.readers import SchemaMismatchError

FIELDS = [
    ORDERLINES["quantity"],
    PRODUCTS["memory"],
    PRODUCTS["stock"],
    PRODUCTS["display_size"],
    CUSTOMERS["dob"],
    CUSTOMERS["gender"],
]
INTEGER_BOUNDARIES = [
    str(sign * 2**bits + offset)
    for bits in (15, 31, 63)
    for sign in (1, -1)
    for offset in (-1, 0)
]
DECIMALS = [
    "99.994" + "9" * 60,
    "99.995",
    "-0.005",
    "0" * 60 + "7",
    "0." + "0" * 60 + "1",
    "1\n",
]
DATES = [
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "1900-02-29",
    "2000-02-29 ",
    "9999-12-31",
]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0019+-. e\t２🙂", max_size=6), min_size=150, max_size=150))
@example([*INTEGER_BOUNDARIES, *DECIMALS, *DATES, None])
def test_casting_matches_python_reference(spark, texts):
    def cast_or_none(field, text):
        with suppress(RowRejectedError):
            return fit(field, text)

    raw_df = create_df(spark, "place INT, text STRING", enumerate(texts))
    typed_df = raw_df.selectExpr(
        "place", *[cast_to_field_sql("text", field) for field in FIELDS]
    )
    assert collect_sorted_rows(typed_df) == [
        (index, *[cast_or_none(field, text) for field in FIELDS])
        for index, text in enumerate(texts)
    ]


def test_typed_rows_are_validated_like_string_rows(spark):
    rows = [(1, 1, 40_000), (2, None, 0), (3, 1, 0), (4, 1, 2)]
    lines_df = create_df(spark, "orderid BIGINT, productid BIGINT, quantity INT", rows)
    assert collect_sorted_rows(
        constraints.validate_rows(lines_df, ORDERLINES), "orderid", "outcome", "rule"
    ) == [
        (1, "type", "quantity"),
        (2, "not_null", "productid"),
        (3, "check", "quantity"),
        (4, None, None),
    ]
    assert collect_sorted_rows(
        constraints.find_violations(lines_df, "check", ORDERLINES), "orderid"
    ) == [(2,), (3,)]


def test_counts_references_blocking_delete_of_selected_parents(spark, tmp_path):
    customers = [make_customer(1), make_customer(2), make_customer(3)]
    orders = [make_order(1, 1), make_order(2, 2), make_order(3, 2), make_order(4, None)]
    shop = Shop.open(spark, write_tables(tmp_path, customers=customers, orders=orders))
    parent_keys_df = create_df(spark, "customerid BIGINT", [(2,), (3,)])
    blockers_df = constraints.count_blocking_references(shop, CUSTOMERS, parent_keys_df)
    assert collect_sorted_rows(blockers_df) == [("customers", 2, "orders", 2)]


def test_scan_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"categoryid": ["1"]}),
        get_table_path(data_dir, "categories") / "0.parquet",
    )
    with pytest.raises(
        SchemaMismatchError, match="'categoryid' is string.*'category_name' is missing"
    ):
        jobs.typed_scan(spark, data_dir)
