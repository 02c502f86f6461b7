"""Jobs that share a store must not lose data and must handle late-arriving rows correctly.

All passwords are dummy test values.
"""

from __future__ import annotations

from datetime import date

import pytest

from tests import one_by_one
from tests.comparing import collect_sorted_rows
from tests.making import (
    add_file,
    make_cart_line,
    make_category,
    make_change,
    make_customer,
    insert,
    make_order_line,
    make_order,
    make_password_request,
    make_product,
    read_tables,
    make_review,
    write_tables,
)
from tillhouse import Store, jobs
from tillhouse.operators.mutations import EditRejectedError
from tillhouse.operators.statements import Delete, Update
from tillhouse.sources.ledger import IdConflictError

IN_TRANSIT_ORDER = make_order(1, status="in transit")


def write_small_shop(folder, **tables) -> str:
    default_tables = {
        "categories": [make_category(1)],
        "products": [make_product(1, 300), make_product(2)],
        "customers": [make_customer(1)],
        "orders": [IN_TRANSIT_ORDER],
        "orderlines": [make_order_line(1, 1)],
    }
    return write_tables(folder / "data", **default_tables | tables)


def read_stored_rows(spark, folder, table: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(Store(spark, folder / "shop").read(table), *columns)


def a_stream_starts_over_after_a_rebuild(spark, folder, _):
    data_dir = write_small_shop(
        folder, changes=[make_change(1, "orders", IN_TRANSIT_ORDER, make_order(1))]
    )
    for _ in range(2):
        jobs.build_shop(spark, data_dir, folder / "shop")
        assert collect_sorted_rows(
            jobs.stream_shop(spark, data_dir, folder / "shop")
        ) == [(1, 300, 0)]


def bulk_edits_reach_the_shop_once_and_leave_the_log_its_numbers(spark, folder, _):
    data_dir = write_small_shop(
        folder, changes=[make_change(1, "cartlines", new=make_cart_line(1, 1))]
    )
    shop_dir = folder / "shop"
    jobs.build_shop(spark, data_dir, shop_dir)
    jobs.update_where(spark, shop_dir, folder / "swap", "Item 1", "Item 2")
    jobs.replay_change_log(spark, folder / "swap", shop_dir)
    jobs.advance_order_status(spark, shop_dir, folder / "sweep")
    for _ in range(2):
        assert collect_sorted_rows(
            jobs.replay_change_log(spark, folder / "sweep", shop_dir)
        ) == [(1, 5000, 0)]
    assert collect_sorted_rows(jobs.replay_change_log(spark, data_dir, shop_dir)) == [
        (1, 5000, 1)
    ]
    assert read_stored_rows(spark, folder, "orders", "order_status") == [("delivered",)]


def another_store_refuses_numbers_that_it_has_had(spark, folder, _):
    data_dir = write_small_shop(
        folder, changes=[make_change(1, "orderlines", new=make_order_line(2, 1))]
    )
    jobs.apply_stock_changes(spark, data_dir, folder / "stock")
    jobs.update_where(spark, data_dir, folder / "swap", "Item 1", "Item 2")
    with pytest.raises(IdConflictError, match="set first_seq"):
        jobs.apply_stock_changes(spark, folder / "swap", folder / "stock")
    jobs.update_where(spark, data_dir, folder / "swap", "Item 1", "Item 2", first_seq=2)
    stock_df = jobs.apply_stock_changes(spark, folder / "swap", folder / "stock")
    assert collect_sorted_rows(stock_df) == [(1, 1, 99), (2, 5, 95)]
    add_file(
        data_dir, "changes", [make_change(2, "orderlines", new=make_order_line(3, 1))]
    )
    with pytest.raises(IdConflictError, match="a bulk edit has used"):
        jobs.apply_stock_changes(spark, data_dir, folder / "stock")


def a_replay_never_overwrites_a_loaded_order(spark, folder, _):
    data_dir = write_small_shop(
        folder,
        inserts=[insert(1, "orders")],
        changes=[make_change(1, "orders", new=make_order(2))],
    )
    jobs.load_orders(spark, data_dir, folder / "shop")
    with pytest.raises(IdConflictError, match="order 2"):
        jobs.replay_change_log(spark, data_dir, folder / "shop")
    loaded_order = (2, None, date(2023, 7, 1), "new order", "bank transfer", 0, 0)
    assert read_stored_rows(spark, folder, "orders") == [
        (*IN_TRANSIT_ORDER.values(), 300, 1),
        loaded_order,
    ]


def a_loaded_customer_keeps_the_cart_count_that_was_sent(spark, folder, _):
    customer_insert = insert(1, "customers", **make_customer(2, cart_count="7"))
    jobs.load_customers(
        spark, write_small_shop(folder, inserts=[customer_insert]), folder / "shop"
    )
    contact = ("First", "Last2", "1 Test Row", None, "0000000102", None, None)
    assert read_stored_rows(spark, folder, "customers")[1] == (
        2,
        *contact,
        "user2",
        "token-a",
        None,
        None,
        7,
    )


def a_late_bad_row_withdraws_its_statement_and_frees_its_keys(spark, folder, _):
    def make_line_insert(
        row_id: int, statement_id: int, productid: int, quantity: str
    ) -> dict:
        return insert(
            row_id,
            "orderlines",
            statement_id,
            orderid=1,
            productid=productid,
            quantity=quantity,
        )

    data_dir = write_small_shop(
        folder, inserts=[make_line_insert(1, 1, 2, "9"), make_line_insert(3, 2, 2, "3")]
    )
    jobs.build_shop(spark, data_dir, folder / "shop")
    assert collect_sorted_rows(
        jobs.validated_load(spark, data_dir, folder / "shop")
    ) == [(1, 1, 0, True), (2, 1, 1, False)]
    add_file(data_dir, "inserts", [make_line_insert(2, 1, 1, "0")])
    assert collect_sorted_rows(
        jobs.validated_load(spark, data_dir, folder / "shop")
    ) == [(1, 2, 1, False), (2, 1, 0, True)]
    assert read_stored_rows(spark, folder, "orderlines") == [(1, 1, 1), (1, 2, 3)]
    assert read_stored_rows(spark, folder, "orders", "order_price", "order_count") == [
        (3300, 2)
    ]
    assert read_stored_rows(spark, folder, "products", "total_sale", "stock") == [
        (1, 99),
        (3, 97),
    ]
    reasons = read_stored_rows(
        spark, folder, "orderlines_quarantine", "row_id", "outcome"
    )
    assert reasons == [(1, "rolled_back"), (2, "check")]


def statements_end_alike_however_their_log_is_split(spark, folder, tables):
    for batch_index in (1, 0):
        data_dir = write_tables(
            folder / f"data{batch_index}",
            **tables | {"inserts": tables["inserts"][batch_index::2]},
        )
        summaries = collect_sorted_rows(
            jobs.validated_load(spark, data_dir, folder / "shop")
        )
    keys = read_stored_rows(spark, folder, "orderlines", "orderid", "productid")
    assert (summaries, keys) == one_by_one.validated_load(tables)


def password_requests_end_alike_however_their_log_is_split(spark, folder, tables):
    chained_requests = [
        make_password_request(9000 + n, "user900", f"token-{n}", f"token-{n + 1}")
        for n in range(6)
    ]
    tables["customers"].append(make_customer(900, password="token-0"))
    tables["passwords"] += chained_requests
    for batch_index in (2, 0, 1):
        batch = {"passwords": tables["passwords"][batch_index::3]}
        data_dir = write_tables(folder / f"data{batch_index}", **tables | batch)
        outcomes = collect_sorted_rows(
            jobs.guarded_update(spark, data_dir, folder / "shop")
        )
    passwords = read_stored_rows(spark, folder, "customers", "customerid", "password")
    assert (outcomes, passwords) == one_by_one.guarded_update(tables)


def a_negative_quantity_is_refused(spark, folder, _):
    with pytest.raises(EditRejectedError, match=r"check \(quantity\)"):
        jobs.update_where(
            spark,
            write_small_shop(folder),
            folder / "out",
            "Item 1",
            "Item 2",
            quantity=-3,
        )
    assert not Store(spark, folder / "out").tables


def edits_go_on_after_the_last_one_that_was_published(spark, folder, _):
    statements = [
        Update("orderlines", "true", {"quantity": "quantity + 1"}),
        Delete("products", "productid = 2"),
        Update("orders", "true", {"order_status": "'delivered'"}),
    ]
    data_dir = write_small_shop(folder, cartlines=[make_cart_line(1, 2)])
    with pytest.raises(EditRejectedError, match="restrict"):
        jobs.edit_shop(spark, data_dir, folder / "shop", statements)
    delete_summary_df = jobs.edit_shop(
        spark, data_dir, folder / "shop", [Delete("cartlines", "true")]
    )
    assert collect_sorted_rows(delete_summary_df) == [(1, "cart_count", 1, 1, 0)]
    assert collect_sorted_rows(
        jobs.edit_shop(spark, data_dir, folder / "shop", statements)
    ) == [
        (1, "order_price", 1, 300, 600),
        (1, "stock", 1, 99, 98),
        (1, "total_sale", 1, 1, 2),
        (3, "total_paid", 1, 0, 600),
    ]


def an_edited_price_holds_for_later_logged_lines(spark, folder, _):
    data_dir = write_small_shop(
        folder,
        changes=[
            make_change(1, "products", make_product(2), make_product(2, discount=10))
        ],
    )
    jobs.replay_change_log(spark, data_dir, folder / "shop")
    jobs.edit_shop(
        spark,
        data_dir,
        folder / "shop",
        [Update("products", "productid = 2", {"discount": "50"})],
    )
    add_file(
        data_dir, "changes", [make_change(2, "orderlines", new=make_order_line(1, 2))]
    )
    jobs.replay_change_log(spark, data_dir, folder / "shop")
    assert read_stored_rows(spark, folder, "orders", "order_price") == [(800,)]


def one_bad_row_fails_its_update_and_no_other(spark, folder, _):
    product_attrs = {"manufacturer": "Velmoq", "chip": "X1"}
    data_dir = write_small_shop(
        folder,
        categories=[make_category(1, "Accessory"), make_category(2, "Accessory")],
        products=[
            make_product(1, categoryid=2, **product_attrs),
            make_product(2, **product_attrs | {"chip": None}),
            make_product(3, product_name="n" * 48, **product_attrs),
        ],
        customers=[
            make_customer(1),
            make_customer(2, username="USER1"),
            make_customer(3, gender="x"),
            make_customer(4),
        ],
        orders=[make_order(1, None, "new order")],
        orderlines=[make_order_line(1, 1, 3)],
    )
    outcomes = {
        1: {"1": "updated", "2": "updated", "3": "updated"},
        2: {"1": "restrict", "2": "withheld"},
        3: {"1": "withheld", "2": "not_null", "3": "type"},
        4: {"1:1": "updated"},
        5: {"1": "duplicate", "2": "duplicate", "3": "check", "4": "withheld"},
        6: {"1": "foreign_key"},
    }
    expected = [
        (statement_id, *row)
        for statement_id, rows in outcomes.items()
        for row in rows.items()
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(jobs.validated_update(spark, data_dir, folder / "shop"))
            == expected
        )
    assert read_stored_rows(spark, folder, "orderlines") == [(1, 1, 2)]
    assert read_stored_rows(spark, folder, "products", "categoryid", "product_name")[
        0
    ] == (1, "Item 1")


def erasing_leaves_no_reference_and_nothing_to_erase(spark, folder, _):
    old_order_attrs = {"order_date": date(2022, 6, 30)}
    data_dir = write_small_shop(
        folder,
        customers=[make_customer(n) for n in (1, 2, 3)],
        orders=[
            make_order(1, **old_order_attrs),
            make_order(2, 2, **old_order_attrs),
            make_order(3, 2, None, **old_order_attrs),
        ],
        cartlines=[make_cart_line(1, 9), make_cart_line(2, 1)],
        feedback=[make_review(1, 1)],
    )
    assert (
        len(
            collect_sorted_rows(
                jobs.erase_dormant_customers(spark, data_dir, folder / "shop")
            )
        )
        == 4
    )
    assert (
        collect_sorted_rows(
            jobs.erase_dormant_customers(spark, folder / "shop", folder / "shop")
        )
        == []
    )
    remaining_ids = {
        "customers": [2, 3],
        "orders": [None, 2, 2],
        "cartlines": [2],
        "feedback": [],
    }
    assert {
        t: [row[0] for row in read_stored_rows(spark, folder, t, "customerid")]
        for t in remaining_ids
    } == remaining_ids


@pytest.mark.parametrize(
    "story",
    [
        a_stream_starts_over_after_a_rebuild,
        bulk_edits_reach_the_shop_once_and_leave_the_log_its_numbers,
        an_edited_price_holds_for_later_logged_lines,
        a_late_bad_row_withdraws_its_statement_and_frees_its_keys,
        statements_end_alike_however_their_log_is_split,
        password_requests_end_alike_however_their_log_is_split,
        edits_go_on_after_the_last_one_that_was_published,
        one_bad_row_fails_its_update_and_no_other,
        another_store_refuses_numbers_that_it_has_had,
        a_replay_never_overwrites_a_loaded_order,
        a_loaded_customer_keeps_the_cart_count_that_was_sent,
        a_negative_quantity_is_refused,
        erasing_leaves_no_reference_and_nothing_to_erase,
    ],
)
def test_sequential_jobs_on_shared_store(spark, side_by_side, odd_dir, story):
    side_by_side(lambda folder, story: story(spark, folder, read_tables(odd_dir)))
