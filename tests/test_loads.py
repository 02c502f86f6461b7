"""Tests for the tables that load jobs write, in addition to the validation outcomes they return."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from tests.making import (
    make_customer,
    create_df,
    insert,
    make_order_line,
    make_order,
    make_product,
    read_tables,
    write_tables,
)
from tillhouse import Shop, Store, jobs
from tillhouse.operators.inserts import with_defaults
from tillhouse.operators.loading import (
    LoadRejectedError,
    validate_inserts,
    get_loaded_rows,
)
from tillhouse.schema import FEEDBACK, ORDERS, TABLES


@pytest.mark.parametrize("name", TABLES)
def test_every_row_is_loaded_or_quarantined_once(spark, side_by_side, odd_dir, name):
    def run_case(folder, name):
        load_job = getattr(jobs, f"load_{name}")
        outcomes = collect_sorted_rows(load_job(spark, odd_dir, folder))
        assert collect_sorted_rows(load_job(spark, odd_dir, folder)) == outcomes

        store = Store(spark, folder)
        rejected_rows = [row[:2] for row in outcomes if row[1] != "loaded"]
        quarantine_df = store.read(f"{name}_quarantine")
        assert collect_sorted_rows(quarantine_df, "row_id", "outcome") == rejected_rows
        assert "password" not in quarantine_df.columns
        keys = collect_sorted_rows(store.read(name), *TABLES[name].key)
        initial_row_count = len(read_tables(odd_dir)[name])
        assert (
            len(keys)
            == len(set(keys))
            == initial_row_count + len(outcomes) - len(rejected_rows)
        )

    side_by_side(run_case)


def test_validated_load_updates_existing_aggregates_exactly_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        categories=[{"categoryid": 1, "category_name": "Laptop"}],
        products=[make_product(1), make_product(2)],
        orders=[make_order(1, None)],
        inserts=[
            insert(1, "orderlines", 1, orderid=1, productid=1, quantity="9"),
            insert(2, "orderlines", 1, orderid=1, productid=2, quantity="0"),
            insert(3, "orderlines", 2, orderid=1, productid=1, quantity="3"),
        ],
    )
    jobs.build_shop(spark, data_dir, tmp_path / "shop")
    for _ in range(2):
        summary_df = jobs.validated_load(spark, data_dir, tmp_path / "shop")
        assert collect_sorted_rows(summary_df) == [(1, 2, 1, False), (2, 1, 0, True)]

    store = Store(spark, tmp_path / "shop")
    assert collect_sorted_rows(store.read("orders"), "order_price", "order_count") == [
        (3000, 1)
    ]
    assert collect_sorted_rows(store.read("products"), "total_sale", "stock") == [
        (0, 100),
        (3, 97),
    ]
    reasons = collect_sorted_rows(
        store.read("orderlines_quarantine"), "row_id", "outcome", "rule"
    )
    assert reasons == [(1, "rolled_back", None), (2, "check", "quantity")]


@pytest.fixture
def shop(spark, tmp_path) -> Shop:
    tables = {
        "orders": [make_order(7)],
        "orderlines": [make_order_line(7, 1)],
        "products": [make_product(1)],
    }
    return Shop.open(
        spark, write_tables(tmp_path, customers=[make_customer(1)], **tables)
    )


def test_typed_batch_gets_defaults_only_for_omitted_columns(spark, shop):
    load_date = date(2023, 7, 9)
    batch_df = with_defaults(
        create_df(spark, "order_status STRING, row_id INT", [(None, 1)]),
        ORDERS,
        load_date,
    )
    loaded_df = get_loaded_rows(validate_inserts(shop, ORDERS, batch_df), ORDERS)
    assert collect_sorted_rows(loaded_df) == [
        (8, None, load_date, None, "bank transfer", 0, 0)
    ]


def test_fail_mode_raises_for_invalid_row_but_not_unverified_review(spark, shop):
    def validate_feedback(*rows):
        batch_df = create_df(
            spark, "row_id INT, customerid BIGINT, productid BIGINT, rate INT", rows
        )
        return validate_inserts(
            shop, FEEDBACK, with_defaults(batch_df, FEEDBACK), on_error="fail"
        )

    assert collect_sorted_rows(
        validate_feedback((1, 1, 1, 5), (2, 1, 2, 9)), "outcome"
    ) == [("loaded",), ("unverified",)]
    with pytest.raises(LoadRejectedError, match=r"row 1 of feedback: check \(rate\)"):
        validate_feedback((1, 1, 1, 9))


def test_insert_defaults_writes_per_table_and_preserves_provided_values(
    spark, tmp_path
):
    order_insert = insert(
        1, "orders", customerid=4, order_status=None, payment_method="cash"
    )
    data_dir = write_tables(
        tmp_path / "data", inserts=[order_insert, order_insert, insert(2, "categories")]
    )
    jobs.insert_defaults(spark, data_dir, tmp_path / "out")
    store = Store(spark, tmp_path / "out")
    orders_df = store.read("completed_orders").drop("statement_id", "ts")
    assert collect_sorted_rows(orders_df) == [(1, 4, "2023-07-01", None, "cash")]
    assert collect_sorted_rows(
        store.read("completed_categories"), "row_id", "category_name"
    ) == [(2, None)]
