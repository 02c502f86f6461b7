"""Streaming results must not depend on arrival order, redelivery, restarts or crashes."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import collect_sorted_rows
from tests.making import (
    add_file,
    make_cart_line,
    make_change,
    make_customer,
    insert,
    make_order_line,
    at_minute,
    make_order,
    make_product,
    make_review,
    make_submission,
    write_tables,
)
from tillhouse import Store, jobs
from tillhouse.incremental.balances import StockMaintainer
from tillhouse.streaming import runner

STREAMS = [name for name in jobs.__all__ if name.startswith("stream_")]


@pytest.mark.parametrize(
    ("crash_after_commit", "options"),
    [(False, {}), (True, {}), (True, {"redelivery_window": "1 day"})],
)
def test_rows_are_applied_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, crash_after_commit, options
):
    sale = make_change(5, "orderlines", new=make_order_line(1, 1, 3))
    data_dir = write_tables(
        tmp_path / "data", products=[make_product(1)], changes=[sale]
    )
    out_dir = tmp_path / "out"
    original_commit = Store.commit

    def crashing_commit(store, *writes, **metadata):
        if crash_after_commit or not metadata:
            original_commit(store, *writes, **metadata)
        if metadata:
            raise OSError("crashed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(Store, "commit", crashing_commit)
        jobs.stream_stock(spark, data_dir, out_dir, **options)

    add_file(
        data_dir,
        "changes",
        [sale, make_change(1, "orderlines", new=make_order_line(2, 1, 4))],
    )
    assert collect_sorted_rows(
        jobs.stream_stock(spark, data_dir, out_dir, **options)
    ) == [(1, 7, 93)]


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", products=[make_product(1)])
    maintainer = StockMaintainer.attached(spark, data_dir, tmp_path / "out")
    query = runner.start(maintainer, data_dir, every="200 milliseconds")
    try:
        for seq in (1, 2):
            add_file(
                data_dir,
                "changes",
                [make_change(seq, "orderlines", new=make_order_line(seq, 1))],
            )
            query.processAllAvailable()
            stock_df = Store(spark, tmp_path / "out").read("product_stock")
            assert collect_sorted_rows(stock_df) == [(1, seq, 100 - seq)]
    finally:
        query.stop()


def run_with_late_change(
    spark, folder, job, late_change: dict, **tables
) -> list[list[tuple]]:
    """Return the job's results before and after a late change arrives."""
    data_dir = write_tables(folder / "data", **tables)
    before = collect_sorted_rows(job(spark, data_dir, folder / "out"))
    add_file(data_dir, "changes", [late_change])
    return [before, collect_sorted_rows(job(spark, data_dir, folder / "out"))]


LATE_CHANGES = {
    "a late repricing corrects a total": (
        jobs.stream_change_log,
        make_change(1, "products", make_product(1), make_product(1, discount=50)),
        {
            "orders": [make_order(1)],
            "changes": [make_change(2, "orderlines", new=make_order_line(1, 1))],
        },
        [[(1, 1, "delivered", 1000, 1)], [(1, 1, "delivered", 500, 1)]],
    ),
    "a late sale moves an alert": (
        jobs.stream_sold_out_alerts,
        make_change(1, "orderlines", new=make_order_line(2, 1, 101)),
        {"changes": [make_change(2, "orderlines", new=make_order_line(1, 1, 100))]},
        [[(2, 1, 100, 0)], [(1, 1, 100, -1)]],
    ),
    "a late delivery overturns a verdict": (
        jobs.stream_live_review_gate,
        make_change(5, "orders", make_order(1, status=None), make_order(1)),
        {
            "orders": [make_order(1, status=None)],
            "orderlines": [make_order_line(1, 1)],
            "submissions": [
                make_submission(n, "INSERT", make_review(1, 1)) for n in (4, 5)
            ],
        },
        [
            [(4, False, None), (5, False, None)],
            [(4, False, None), (5, True, make_order(1)["order_date"])],
        ],
    ),
    "a late change bridges two sessions": (
        jobs.stream_cart_sessions,
        make_change(30, "cartlines", old=make_cart_line(1, 1)),
        {
            "changes": [
                make_change(n, "cartlines", new=make_cart_line(1, 1)) for n in (0, 60)
            ]
        },
        [
            [
                (1, at_minute(0), at_minute(0), 1, 0, 0),
                (1, at_minute(60), at_minute(60), 1, 0, 0),
            ],
            [(1, at_minute(0), at_minute(60), 2, 0, 1)],
        ],
    ),
}


@pytest.mark.parametrize("story", LATE_CHANGES)
def test_late_changes_correct_stored_results(spark, side_by_side, story):
    def run_scenario(folder, story):
        job, late_change, tables, expected = LATE_CHANGES[story]
        results = run_with_late_change(
            spark, folder, job, late_change, products=[make_product(1)], **tables
        )
        assert results == expected

    side_by_side(run_scenario)


def test_stages_typed_rows_and_quarantines_invalid_rows_without_passwords(
    spark, tmp_path
):
    rows = [insert(1, "orders"), insert(2, "customers", **make_customer(1, phone=None))]
    jobs.stream_screen_inserts(
        spark, write_tables(tmp_path / "data", inserts=rows), tmp_path / "out"
    )
    store = Store(spark, tmp_path / "out")
    staged = collect_sorted_rows(
        store.read("staged_orders"), "order_date", "order_status", "payment_method"
    )
    assert staged == [(at_minute(1).date(), "new order", "bank transfer")]
    (rejected,) = store.read("quarantine").collect()
    assert (rejected.row_id, rejected.outcome, rejected.rule) == (
        2,
        "not_null",
        "phone",
    )
    assert "user1" in str(rejected) and make_customer(1)["password"] not in str(
        rejected
    )
