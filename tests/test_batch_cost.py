"""Batch I/O must scale with the size of the batch, not the size of the stored tables."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pytest

from tests.comparing import (
    assert_matches_sql,
    collect_sorted_rows,
    get_input_records_read,
)
from tests.making import (
    add_file,
    make_cart_line,
    make_category,
    make_change,
    make_customer,
    insert,
    make_order_line,
    make_order,
    get_table_path,
    make_product,
    make_review,
    make_submission,
    write_tables,
)
from tillhouse import Store, jobs
from tillhouse.operators.statements import Delete, Update
from tillhouse.sources import store as store_module

STREAMS = [
    "stream_shop",
    "stream_live_review_gate",
    "stream_change_log",
    "stream_order_totals",
    "stream_total_paid",
    "stream_verified_feedback",
]

# Maps each line-item load job to its target table and the ID column used for range partitioning.
LOADS = {
    "load_orderlines": ("orderlines", "orderid"),
    "validated_load": ("orderlines", "orderid"),
    "load_cartlines": ("cartlines", "customerid"),
}


def corrupt_later_ranges(store_dir: Path) -> None:
    """Corrupt the Parquet files in every ID range partition except the first."""
    paths = list(store_dir.rglob("id_range=[1-9]/*.parquet"))
    assert len(paths) >= 7
    for path in paths:
        path.write_text("not Parquet, so reading it would fail")


@pytest.mark.parametrize("name", STREAMS)
def test_single_key_batch_reads_only_its_partition(
    spark, side_by_side, monkeypatch, name
):
    def run_case(folder, name):
        job, ids = getattr(jobs, name), range(1, 80)
        data_dir = write_tables(
            folder / "data",
            products=[make_product(1), make_product(2)],
            customers=[make_customer(n) for n in ids],
            orders=[make_order(n, n) for n in ids],
            orderlines=[make_order_line(n, 1) for n in ids],
        )
        job(spark, data_dir, folder / "out")
        corrupt_later_ranges(folder / "out")

        delivery = make_change(2, "orders", make_order(1, status=None), make_order(1))
        add_file(
            data_dir,
            "changes",
            [make_change(1, "orderlines", new=make_order_line(1, 2)), delivery],
        )
        add_file(
            data_dir, "submissions", [make_submission(3, "INSERT", make_review(1, 1))]
        )
        version_before = Store(spark, folder / "out").version
        job(spark, data_dir, folder / "out")
        assert Store(spark, folder / "out").version == version_before + 1

    monkeypatch.setattr(store_module, "IDS_PER_RANGE", 10)
    side_by_side(run_case)


@pytest.mark.parametrize("name", LOADS)
def test_load_reads_only_affected_partition(spark, side_by_side, monkeypatch, name):
    def run_case(folder, name):
        job, (table, parent_key), ids = getattr(jobs, name), LOADS[name], range(1, 80)

        def make_insert(row_id: int, productid: int) -> dict:
            return insert(
                row_id, table, **{parent_key: 1}, productid=productid, quantity="4"
            )

        data_dir = write_tables(
            folder / "data",
            categories=[make_category(1)],
            products=[make_product(n) for n in (1, 2, 3)],
            customers=[make_customer(n) for n in ids],
            orders=[make_order(n, n) for n in ids],
            orderlines=[make_order_line(n, 1) for n in ids],
            cartlines=[make_cart_line(n, 1) for n in ids],
            inserts=[make_insert(2, 2)],
        )
        job(spark, data_dir, folder / "out")
        corrupt_later_ranges(folder / "out")

        add_file(data_dir, "inserts", [make_insert(1, 3), make_insert(3, 1)])
        job(spark, data_dir, folder / "out")
        lines_df = Store(spark, folder / "out").read(
            table, spark.range(1, 2).toDF(parent_key)
        )
        assert collect_sorted_rows(lines_df) == [(1, 1, 1), (1, 2, 4), (1, 3, 4)]

    monkeypatch.setattr(store_module, "IDS_PER_RANGE", 10)
    side_by_side(run_case)


def test_late_statement_revalidates_statements_in_other_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "IDS_PER_RANGE", 10)
    late_insert, other_partition_insert = (
        insert(n, "orderlines", orderid=n, productid=1, quantity="1") for n in (1, 55)
    )
    data_dir = write_tables(
        tmp_path / "data",
        products=[make_product(1)],
        orders=[make_order(1), make_order(55)],
        inserts=[other_partition_insert],
    )
    jobs.load_orders(spark, data_dir, tmp_path / "out")
    jobs.validated_load(spark, data_dir, tmp_path / "out")
    add_file(data_dir, "inserts", [late_insert])
    summary_df = jobs.validated_load(spark, data_dir, tmp_path / "out")
    assert collect_sorted_rows(summary_df) == [(1, 1, 0, True), (55, 1, 0, True)]


def test_merge_rewrites_only_affected_months_and_empty_merge_is_noop(spark, tmp_path):
    march, april, may = (make_order(n, order_date=date(2023, n, 1)) for n in (3, 4, 5))
    data_dir = write_tables(tmp_path / "data", orders=[march, april, may])
    jobs.merge_order_changes(spark, data_dir, tmp_path / "out")
    add_file(
        data_dir,
        "changes",
        [make_change(1, "orders", april, april | {"order_date": date(2023, 5, 2)})],
    )
    jobs.merge_order_changes(spark, data_dir, tmp_path / "out")
    rewritten_dir = Path(Store(spark, tmp_path / "out").folders("orders")[-1])
    assert [path.name for path in rewritten_dir.glob("month=*")] == ["month=202305"]

    paths_before = set((tmp_path / "out").rglob("*"))
    merged_df = jobs.merge_order_changes(spark, data_dir, tmp_path / "out")
    assert set((tmp_path / "out").rglob("*")) == paths_before
    assert collect_sorted_rows(
        merged_df.selectExpr("orderid", "month(order_date)")
    ) == [(3, 3), (4, 5), (5, 5)]


def test_batch_reads_only_new_log_files(spark, tmp_path):
    first_change, late_change = (
        make_change(seq, "orderlines", new=make_order_line(seq, 1, seq))
        for seq in (2, 1)
    )
    data_dir = write_tables(
        tmp_path / "my data", products=[make_product(1)], changes=[first_change]
    )
    jobs.apply_stock_changes(spark, data_dir, tmp_path / "out")
    (processed_file,) = get_table_path(data_dir, "changes").iterdir()
    original_stat = processed_file.stat()
    # Corrupt the file so that reading it would fail, but preserve its size and timestamps.
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    add_file(data_dir, "changes", [first_change, late_change])
    assert collect_sorted_rows(
        jobs.apply_stock_changes(spark, data_dir, tmp_path / "out")
    ) == [(1, 3, 97)]


def test_replay_does_not_scan_full_batch_in_every_step(spark, tmp_path):
    changes = [
        make_change(1, "products", make_product(1), make_product(1, discount=50)),
        make_change(2, "orderlines", new=make_order_line(1, 1)),
        make_change(3, "orders", make_order(1, status=None), make_order(1)),
        *[
            make_change(seq, "cartlines", make_cart_line(1, 1), make_cart_line(1, 1))
            for seq in range(4, 5000)
        ],
    ]
    data_dir = write_tables(
        tmp_path,
        products=[make_product(1)],
        customers=[make_customer(1)],
        orders=[make_order(1, status=None)],
        changes=changes,
    )
    records_read_before = get_input_records_read(spark)
    assert collect_sorted_rows(jobs.replay_change_log(spark, data_dir)) == [(1, 500, 0)]
    assert get_input_records_read(spark) - records_read_before < 12 * len(changes)


def test_replay_handles_empty_feeds_nulls_and_duplicates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        products=[make_product(1)],
        customers=[make_customer(1)],
        orders=[make_order(1, status=None), make_order(2, None, None)],
        changes=[
            make_change(11, "orders", make_order(1, status=None), make_order(1)),
            make_change(12, "orders", make_order(2, None, None), make_order(2)),
        ],
    )
    assert collect_sorted_rows(
        jobs.replay_change_log(spark, data_dir, tmp_path / "out")
    ) == [(1, 0, 0)]

    lines = [
        make_order_line(1, 1, 3),
        make_order_line(2, 1),
        make_order_line(1, 9),
        make_order_line(None, 1),
        make_order_line(1, None),
        make_order_line(1, 1, None),
    ]
    late_changes = [
        make_change(seq, "orderlines", new=row)
        for seq, row in enumerate(lines, start=2)
    ]
    late_changes.append(
        make_change(1, "products", make_product(1), make_product(1, discount=50))
    )
    late_changes.append(
        make_change(0, "products", make_product(9), make_product(9, discount=10))
    )
    add_file(data_dir, "changes", late_changes * 2)
    customers_df = jobs.replay_change_log(spark, data_dir, tmp_path / "out")
    assert collect_sorted_rows(customers_df) == [(1, 1500, 0)]
    assert_matches_sql(customers_df, jobs.replay_change_log, data_dir)
    malformed_df = Store(spark, tmp_path / "out").read("malformed_changes")
    assert collect_sorted_rows(malformed_df, "seq") == [(5,), (6,), (7,)]


def test_edit_scans_orders_once_per_statement(spark, tmp_path):
    orders = [make_order(n, status="in transit") for n in range(5000)]
    data_dir = write_tables(
        tmp_path / "data",
        products=[make_product(1)],
        customers=[make_customer(1)],
        orders=orders,
        orderlines=[make_order_line(1, 1)],
    )
    jobs.edit_shop(spark, data_dir, tmp_path / "out", [])
    statements = [
        Update("orderlines", "true", {"quantity": "2"}),
        Update("orders", "orderid = 1", {"order_status": "'delivered'"}),
    ]
    records_read_before = get_input_records_read(spark)
    assert collect_sorted_rows(
        jobs.edit_shop(spark, data_dir, tmp_path / "out", statements)
    ) == [
        (1, "order_price", 1, 1000, 2000),
        (1, "stock", 1, 99, 98),
        (1, "total_sale", 1, 1, 2),
        (2, "total_paid", 1, 0, 2000),
    ]
    assert get_input_records_read(spark) - records_read_before < 2.5 * len(orders)


def test_edit_handles_duplicate_ids_nulls_key_updates_and_no_matches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        products=[
            make_product(1),
            make_product(2, opening_stock=None),
            make_product(3, 500),
            make_product(4, 700),
        ],
        customers=[make_customer(1)],
        orders=[
            make_order(1, None, "in transit"),
            make_order(2, status=None),
            make_order(2, status=None),
        ],
        orderlines=[make_order_line(1, 1), make_order_line(2, 2)],
    )
    statements = [
        Update("orderlines", "true", {"quantity": "quantity + 1"}),
        Delete("orderlines", "false"),
        Update("orders", "true", {"order_status": "'delivered'"}),
        Update("products", "productid > 2", {"productid": "7 - productid"}),
        Update("customers", "true", {"cart_count": "3"}),
        Update("customers", "true", {"email": "NULL"}),
    ]
    assert collect_sorted_rows(
        jobs.edit_shop(spark, data_dir, statements=statements)
    ) == [
        (1, "order_price", 1, 1000, 2000),
        *[(1, "order_price", 2, 1000, 2000)] * 4,
        (1, "stock", 1, 99, 98),
        (1, "total_sale", 1, 1, 2),
        (1, "total_sale", 2, 1, 2),
        (3, "total_paid", 1, 0, 2000),
        (4, "product_price", 3, 500, 700),
        (4, "product_price", 4, 700, 500),
        (5, "cart_count", 1, 0, 3),
    ]
