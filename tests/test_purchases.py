"""Tests for streaming review verification with frequently updated, large and edge-case orders."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from tests.comparing import (
    assert_matches_sql,
    collect_sorted_rows,
    get_input_records_read,
)
from tests.making import (
    add_file,
    make_change,
    make_order_line,
    at_minute,
    make_order,
    make_review,
    make_submission,
    write_tables,
)
from tillhouse import jobs


def test_skewed_customer_product_key_matches_reference_sql(
    spark, tmp_path, as_if_large
):
    rng, changes = Random(4), []
    for seq in range(900):
        orderid = rng.randrange(40)
        ts = at_minute(seq + rng.randrange(-60, 60))
        order_date = date(2023, 1, 1) + timedelta(days=rng.randrange(150))
        order_header = make_order(
            orderid,
            rng.choice([1, 1, 2]),
            rng.choice(["delivered", None]),
            order_date=order_date,
        )
        table, row = rng.choice(
            [("orders", order_header), ("orderlines", make_order_line(orderid, 1))]
        )
        old_row, new_row = rng.choice(
            [(row, row), (row, row), (None, row), (row, None)]
        )
        changes.append(make_change(seq, table, old_row, new_row, ts=ts))
    submissions = [
        make_submission(n, "INSERT", make_review(1, 1)) for n in range(-70, 1000)
    ]
    input_dir = write_tables(tmp_path, changes=changes, submissions=submissions)
    assert_matches_sql(
        jobs.stream_live_review_gate(spark, input_dir),
        jobs.stream_live_review_gate,
        input_dir,
    )


def test_unreviewed_order_lines_are_only_stored_and_filtered(spark, tmp_path):
    order_lines = [
        make_order_line(orderid, productid)
        for orderid in range(10)
        for productid in range(1000)
    ]
    input_dir = write_tables(
        tmp_path,
        orders=[make_order(orderid) for orderid in range(10)],
        orderlines=order_lines,
        submissions=[make_submission(1, "INSERT", make_review(1, 7))],
    )
    initial_records_read = get_input_records_read(spark)
    assert collect_sorted_rows(jobs.stream_live_review_gate(spark, input_dir)) == [
        (1, True, date(2023, 5, 10))
    ]
    assert get_input_records_read(spark) - initial_records_read < 3 * len(order_lines)


def test_handles_reassigned_orders_null_customers_and_duplicates(spark, tmp_path):
    review_keys = [
        (1, 1),
        (2, 2),
        (1, 1),
        (2, 2),
        (2, 1),
        (3, 1),
        (3, 2),
        (None, 1),
        (3, None),
        (2, 9),
    ]
    submissions = [
        make_submission(10 * n, "INSERT", make_review(*key))
        for n, key in enumerate(review_keys, 1)
    ]
    input_dir = write_tables(
        tmp_path / "data",
        orders=[
            make_order(1, 1),
            make_order(2, None),
            make_order(3, 3),
            make_order(3, 3),
        ],
        orderlines=[
            make_order_line(*key)
            for key in [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 1), (4, 2)]
        ],
        changes=[make_change(25, "orders", make_order(1, 1), make_order(1, 2))],
        submissions=submissions * 2,
    )

    def run_and_get_accepted_ids() -> list[int]:
        result_df = jobs.stream_live_review_gate(spark, input_dir, tmp_path / "out")
        assert_matches_sql(result_df, jobs.stream_live_review_gate, input_dir)
        return [
            submission_id
            for submission_id, is_accepted, _ in collect_sorted_rows(result_df)
            if is_accepted
        ]

    assert run_and_get_accepted_ids() == [10, 40, 50, 60]
    add_file(input_dir, "changes", [make_change(5, "orders", new=make_order(4, 3))])
    assert run_and_get_accepted_ids() == [10, 40, 50, 60, 70]
