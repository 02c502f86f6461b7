"""Tests that per-change rules hold regardless of how the change log is split into batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.making import (
    add_file,
    make_cart_line,
    make_change,
    make_customer,
    create_df,
    make_order_line,
    make_order,
    make_product,
    read_tables,
    make_review,
    make_submission,
    write_tables,
)
from tillhouse import Store, jobs
from tillhouse.operators import mutations

BATCH_JOBS = [
    "apply_order_changes",
    "apply_feedback_edits",
    "apply_price_changes",
    "apply_stock_changes",
    "apply_cart_changes",
    "apply_deliveries",
    "merge_orderline_changes",
    "merge_order_changes",
    "verify_feedback",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batches_are_order_independent_and_idempotent(
    spark, side_by_side, odd_dir, name
):
    def run_case(folder, name):
        job = getattr(jobs, name)
        tables = read_tables(odd_dir)
        logs = {
            log_name: tables.pop(log_name) for log_name in ("changes", "submissions")
        }
        data_dir = write_tables(folder / "data", **tables)
        for offset in (0, 1):
            for log_name, rows in logs.items():
                add_file(data_dir, log_name, rows[offset::2])
            job(spark, data_dir, folder / "out")
        assert_matches_sql(job(spark, data_dir, folder / "out"), job, odd_dir)

    side_by_side(run_case)


def test_incremental_batch_needs_only_stored_state_and_changes(spark, tmp_path):
    snapshot_dir = write_tables(
        tmp_path / "first",
        products=[make_product(1)],
        orderlines=[make_order_line(1, 1, 4)],
    )
    jobs.apply_stock_changes(spark, snapshot_dir, tmp_path / "out")
    add_file(
        tmp_path / "next",
        "changes",
        [make_change(1, "orderlines", new=make_order_line(2, 1, 3))],
    )
    stock_df = jobs.apply_stock_changes(spark, tmp_path / "next", tmp_path / "out")
    assert collect_sorted_rows(stock_df) == [(1, 7, 93)]


@pytest.fixture(scope="module")
def story(tmp_path_factory) -> str:
    """Write a dataset that reprices product 1 from 900 to 800 and delivers order 3 (total 500) twice."""
    old_product = make_product(1, discount=10)
    new_product = make_product(1, discount=20)
    in_transit_order = make_order(3, status="in transit")
    delivered_order = make_order(3)
    return write_tables(
        tmp_path_factory.mktemp("story"),
        products=[old_product, make_product(2, 500)],
        customers=[make_customer(1), make_customer(2)],
        orders=[
            make_order(1, 2, "new order"),
            make_order(2, 2, "new order"),
            in_transit_order,
        ],
        orderlines=[make_order_line(3, 2)],
        cartlines=[make_cart_line(1, 1), make_cart_line(1, 2)],
        changes=[
            make_change(1, "orderlines", new=make_order_line(1, 1)),
            make_change(2, "products", old_product, new_product),
            make_change(3, "orderlines", old=make_order_line(1, 1)),
            make_change(4, "orders", in_transit_order, delivered_order),
            make_change(5, "orders", delivered_order, in_transit_order),
            make_change(
                6, "orders", in_transit_order, delivered_order | {"customerid": 2}
            ),
            make_change(7, "orderlines", make_order_line(3, 2), make_order_line(2, 2)),
            make_change(8, "cartlines", old=make_cart_line(1, 1)),
            make_change(9, "cartlines", make_cart_line(1, 2), make_cart_line(2, 2)),
            make_change(10, "products", new_product, new_product | {"import_price": 1}),
        ],
    )


def test_only_discount_and_list_price_changes_trigger_repricing(spark, tmp_path, story):
    history_df = jobs.apply_price_changes(spark, story, tmp_path).filter(
        "productid = 1"
    )
    assert collect_sorted_rows(history_df, "seq", "next_seq", "product_price") == [
        (-1, 2, 900),
        (2, None, 800),
    ]
    products_df = Store(spark, tmp_path).read("products").filter("productid = 1")
    assert collect_sorted_rows(
        products_df, "discount", "import_price", "product_price"
    ) == [(20, 1, 800)]


def test_line_delete_uses_price_as_of_change_and_move_transfers_value(spark, story):
    assert collect_sorted_rows(jobs.apply_order_changes(spark, story)) == [
        (1, 100, 0),
        (2, 500, 1),
        (3, 0, 0),
    ]
    assert collect_sorted_rows(jobs.reconcile_order_totals(spark, story)) == [
        (1, 100, 0, 100)
    ]


def test_every_delivery_credits_customer_in_before_image(spark, story):
    assert collect_sorted_rows(jobs.apply_deliveries(spark, story)) == [
        (1, 2, 1000),
        (2, 0, 0),
    ]
    assert collect_sorted_rows(jobs.reconcile_deliveries(spark, story)) == [
        (3, "delivered", 2, 1)
    ]


def test_cart_counts_reflect_deletes_and_moves(spark, story):
    assert collect_sorted_rows(jobs.apply_cart_changes(spark, story)) == [
        (1, 0),
        (2, 1),
    ]


def test_malformed_change_is_quarantined_once(spark, tmp_path):
    malformed_change = make_change(1, "orders", make_order(1), make_order(2))
    data_dir = write_tables(
        tmp_path / "data",
        orders=[make_order(1)],
        changes=[malformed_change, malformed_change],
    )
    merged_df = jobs.merge_order_changes(spark, data_dir, tmp_path / "out")
    assert collect_sorted_rows(merged_df, "orderid", "last_seq") == [(1, None)]
    assert collect_sorted_rows(
        Store(spark, tmp_path / "out").read("malformed_changes"), "seq"
    ) == [(1,)]


def test_rejected_review_edits_include_reason(spark, tmp_path):
    edits = [
        make_review(1, 1, 2),
        make_review(1, 1, 9),
        make_review(1, 2, 1),
        make_review(1, 3, 1),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        orders=[make_order(1)],
        orderlines=[make_order_line(1, 1), make_order_line(1, 3)],
        feedback=[make_review(1, 1), make_review(1, 2)],
        submissions=[
            make_submission(n, "UPDATE", edit) for n, edit in enumerate(edits)
        ],
    )
    reviews_df = jobs.apply_feedback_edits(spark, data_dir, tmp_path / "out")
    assert collect_sorted_rows(reviews_df, "productid", "rate", "edited") == [
        (1, 2, True),
        (2, 5, False),
    ]
    rejected_df = Store(spark, tmp_path / "out").read("refused_review_edits")
    assert collect_sorted_rows(rejected_df, "submission_id", "outcome") == [
        (1, "check"),
        (2, "unverified"),
        (3, "missing_row"),
    ]


def test_update_uses_old_values_and_never_creates_duplicate_keys(spark):
    df = create_df(
        spark, "id INT, other INT", [(1, 9), (2, 1), (3, 8), (4, 8), (5, 5), (6, None)]
    )
    assignments = {"id": F.col("other"), "other": F.col("id")}
    result = mutations.update_where(df, F.col("other") > 0, assignments, ["id"])
    assert collect_sorted_rows(result.table) == [
        (2, 1),
        (3, 8),
        (4, 8),
        (5, 5),
        (6, None),
        (9, 1),
    ]
    assert collect_sorted_rows(result.feed, "old.id", "new.id") == [(1, 9), (5, 5)]
    assert collect_sorted_rows(result.conflicts, "id") == [(2,), (3,), (4,)]


@pytest.mark.parametrize(
    ("name", "table", "merge"),
    [
        ("delete_where", "orderlines", "merge_orderline_changes"),
        ("update_where", "orderlines", "merge_orderline_changes"),
        ("advance_order_status", "orders", "merge_order_changes"),
    ],
)
def test_merging_bulk_edit_changes_reproduces_edited_table(
    spark, side_by_side, sample_dir, name, table, merge
):
    def run_case(folder, name, table, merge):
        data_dir = write_tables(
            folder / "data", **read_tables(sample_dir("sf0.001")) | {"changes": []}
        )
        getattr(jobs, name)(spark, data_dir, folder / "edit")
        edited_df = Store(spark, folder / "edit").read(table)
        original_rows = collect_sorted_rows(
            getattr(jobs, merge)(spark, data_dir, folder / "merged"), *edited_df.columns
        )
        merged_df = getattr(jobs, merge)(spark, folder / "edit", folder / "merged")
        assert (
            collect_sorted_rows(merged_df, *edited_df.columns)
            == collect_sorted_rows(edited_df)
            != original_rows
        )

    side_by_side(run_case)
