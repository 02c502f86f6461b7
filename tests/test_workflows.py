"""Tests for the output of end-to-end shop jobs, including after failures and reruns."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.making import (
    add_file,
    make_category,
    make_change,
    make_customer,
    make_order_line,
    make_order,
    make_product,
    read_tables,
    write_tables,
)
from tests.serial_shop import SerialShop
from tillhouse import Shop, Store, jobs
from tillhouse.schema import TABLES
from tillhouse.sources import files


@pytest.fixture
def stopped(monkeypatch):
    """Return a helper that runs a job and injects a failure just before it commits."""

    def fail_commit(*_):
        raise OSError("stopped")

    def run_with_failure(job, *args):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(files, "create_text", fail_commit)
            job(*args)

    return run_with_failure


def test_build_replaces_previous_shop_atomically(spark, tmp_path, odd_dir, stopped):
    categories_with_duplicates = [
        make_category(1, "Old"),
        make_category(2, "Twin"),
        make_category(2, "Other twin"),
    ]
    jobs.build_shop(
        spark,
        write_tables(tmp_path / "old", categories=categories_with_duplicates),
        tmp_path / "shop",
    )
    stopped(jobs.build_shop, spark, odd_dir, tmp_path / "shop")
    previous_store = Store(spark, tmp_path / "shop")
    assert collect_sorted_rows(previous_store.read("categories")) == [(1, "Old")]
    assert (
        collect_sorted_rows(previous_store.read("rejected_rows"), "outcome", "rule")
        == [("duplicate", "key")] * 2
    )

    jobs.build_shop(spark, odd_dir, tmp_path / "shop")
    store = Store(spark, tmp_path / "shop")
    reference_shop = SerialShop(read_tables(odd_dir))
    for name, table in TABLES.items():
        columns = [field.name for field in table.fields]
        expected = sort_rows(
            [row[c] for c in columns] for row in reference_shop.rows[name].values()
        )
        assert collect_sorted_rows(store.read(name), *columns) == expected, name


def test_stream_resumes_after_batch_replay_and_corrects_total_paid(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        products=[make_product(1)],
        customers=[make_customer(1)],
        orders=[make_order(1, status=None)],
        changes=[
            make_change(2, "orderlines", new=make_order_line(1, 1)),
            make_change(3, "orders", make_order(1, status=None), make_order(1)),
        ],
    )
    assert collect_sorted_rows(
        jobs.replay_change_log(spark, data_dir, tmp_path / "shop")
    ) == [(1, 1000, 0)]
    add_file(
        data_dir,
        "changes",
        [make_change(1, "products", make_product(1), make_product(1, discount=30))],
    )
    assert collect_sorted_rows(
        jobs.stream_shop(spark, data_dir, tmp_path / "shop")
    ) == [(1, 700, 0)]


def test_fulfilment_is_idempotent_and_writes_consistent_tables(
    spark, tmp_path, odd_dir
):
    jobs.fulfil_orders(spark, odd_dir, tmp_path)
    statements_df = jobs.fulfil_orders(spark, odd_dir, tmp_path)
    assert_matches_sql(statements_df, jobs.fulfil_orders, odd_dir)

    store = Store(spark, tmp_path)
    for table, recomputed_df in (
        ("products", jobs.derive_sales_and_stock(spark, tmp_path)),
        ("orders", jobs.derive_order_totals(spark, tmp_path)),
        ("customers", statements_df.select("customerid", "total_paid")),
    ):
        assert collect_sorted_rows(
            store.read(table), *recomputed_df.columns
        ) == collect_sorted_rows(recomputed_df)
    submission_ids = {
        row["submission_id"]
        for row in read_tables(odd_dir)["submissions"]
        if row["op"] == "INSERT"
    }
    assert store.read("accepted_reviews").count() + store.read(
        "refused_reviews"
    ).count() == len(submission_ids)


def test_snapshot_round_trips_and_is_partitioned_and_sorted(
    spark, tmp_path, odd_dir, sample_dir
):
    jobs.write_snapshot(spark, sample_dir("sf0.001"), tmp_path)
    jobs.write_snapshot(spark, odd_dir, tmp_path)
    store = Store(spark, tmp_path)
    shop = Shop.open(spark, odd_dir)
    assert collect_sorted_rows(store.read("orders")) == collect_sorted_rows(shop.orders)
    assert collect_sorted_rows(store.read("products")) == collect_sorted_rows(
        shop.products
    )

    partitions = sorted(
        path.name for path in Path(*store.folders("orders")).glob("month=*")
    )
    assert partitions == ["month=202304", "month=202305", "month=202306"]
    prices = pq.read_table(*store.folders("products"))["product_price"].to_pylist()
    assert prices == sorted(prices)
