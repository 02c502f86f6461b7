"""Tests for edge cases in the derived columns and standard reports."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.making import (
    make_category,
    make_customer,
    create_df,
    make_order_line,
    make_order,
    make_product,
    write_tables,
)
from tillhouse import Shop, Store, jobs
from tillhouse.operators import lookups, reports


def test_sale_price_truncates_to_hundreds_before_discount(spark, tmp_path):
    products = [
        make_product(n, price, discount=10) for n, price in enumerate([199, 99, -199])
    ]
    prices_df = jobs.derive_product_price(
        spark, write_tables(tmp_path, products=products)
    )
    assert collect_sorted_rows(prices_df, "productid", "product_price") == [
        (0, 90),
        (1, 0),
        (2, -90),
    ]


def test_order_total_does_not_overflow_int32(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        products=[make_product(1, 33_812_400)],
        orders=[make_order(1)],
        orderlines=[make_order_line(1, 1, 64)],
    )
    assert collect_sorted_rows(jobs.derive_order_totals(spark, input_dir)) == [
        (1, 2_163_993_600, 1)
    ]


@pytest.fixture
def shop_with_unknown_price(spark, tmp_path) -> Shop:
    input_dir = write_tables(
        tmp_path,
        categories=[make_category(1)],
        products=[make_product(1, 200), make_product(2), make_product(3, 100)],
        customers=[make_customer(1), make_customer(2)],
        orders=[make_order(1), make_order(2)],
        orderlines=[make_order_line(1, 1), make_order_line(1, 2)],
    )
    shop = Shop.open(spark, input_dir)
    price = F.when(F.col("productid") != 2, F.col("product_price"))
    return shop.replacing(products=shop.products.withColumn("product_price", price))


def test_totals_are_null_for_null_price_and_zero_without_order_lines(
    shop_with_unknown_price,
):
    orders_df = shop_with_unknown_price.totalled_orders
    assert collect_sorted_rows(orders_df, "orderid", "order_price", "order_count") == [
        (1, None, 2),
        (2, 0, 0),
    ]
    customers_df = shop_with_unknown_price.table("customers", "total_paid")
    assert collect_sorted_rows(customers_df, "customerid", "total_paid") == [
        (1, None),
        (2, 0),
    ]


def test_null_price_sorts_last(shop_with_unknown_price):
    ranked_df = reports.category_by_price(shop_with_unknown_price, "Laptop")
    assert collect_sorted_rows(ranked_df, "sort_position", "product_price") == [
        (1, 100),
        (2, 200),
        (3, None),
    ]


def test_rankings_by_units_sold(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        categories=[
            make_category(1, "Accessory"),
            make_category(2, "Accessory"),
            make_category(3, "Accessory "),
        ],
        products=[
            make_product(1),
            make_product(2, categoryid=2),
            make_product(3),
            make_product(4, categoryid=3),
        ],
        orderlines=[make_order_line(1, 1, 2), make_order_line(1, 2, 5)],
    )

    def collect_units_sold(ranked_df):
        return [
            units_sold
            for _, units_sold in collect_sorted_rows(
                ranked_df, "sort_position", "total_sale"
            )
        ]

    assert collect_units_sold(jobs.category_sales_with_stock(spark, input_dir)) == [
        0,
        2,
        5,
    ]
    assert collect_units_sold(
        jobs.category_sales_with_stock(spark, input_dir, ascending=False)
    ) == [5, 2, 0]
    category_names_df = create_df(spark, "category_name STRING", [("Accessory",)])
    assert collect_units_sold(
        lookups.best_sellers(Shop.open(spark, input_dir), category_names_df, top_n=1)
    ) == [5]


def test_largest_order_supports_all_time_and_window_scopes(spark, tmp_path):
    order_dates = [
        date(2023, 4, 30),
        date(2023, 5, 1),
        date(2023, 5, 31),
        date(2023, 5, 9),
    ]
    input_dir = write_tables(
        tmp_path,
        products=[make_product(1)],
        orders=[make_order(n, order_date=day) for n, day in enumerate(order_dates)],
        orderlines=[
            make_order_line(n, 1, quantity) for n, quantity in enumerate([9, 5, 5, 1])
        ],
    )
    assert collect_sorted_rows(jobs.largest_order(spark, input_dir)) == []
    assert collect_sorted_rows(
        jobs.largest_order(spark, input_dir, scope="window"), "orderid"
    ) == [(1,), (2,)]
    with pytest.raises(ValueError, match="scope"):
        jobs.largest_order(spark, input_dir, scope="month")


def test_sold_out_excludes_oversold_products_by_default(spark, tmp_path):
    products = [
        make_product(n, opening_stock=stock) for n, stock in enumerate([0, -1, None, 1])
    ]
    input_dir = write_tables(tmp_path, products=products)
    assert collect_sorted_rows(jobs.sold_out_products(spark, input_dir), "stock") == [
        (0,)
    ]
    with_oversold_df = jobs.sold_out_products(spark, input_dir, include_oversold=True)
    assert collect_sorted_rows(with_oversold_df, "stock") == [(-1,), (0,)]


def test_cheapest_keeps_ties_and_matches_manufacturer_exactly(spark, tmp_path):
    manufacturer_prices = [
        ("Velmoq ", 100),
        ("Velmoq", 200),
        ("Velmoq", 299),
        ("Velmoq", 300),
        (None, 100),
    ]
    products = [
        make_product(n, price, manufacturer=manufacturer)
        for n, (manufacturer, price) in enumerate(manufacturer_prices)
    ]
    cheapest_df = jobs.cheapest_by_manufacturer(
        spark, write_tables(tmp_path, products=products)
    )
    assert collect_sorted_rows(cheapest_df, "productid") == [(1,), (2,)]


def test_float_display_size_matches_decimal_column(spark, tmp_path):
    laptop = make_product(1, display_size=Decimal("15.6"), memory=8)
    input_dir = write_tables(tmp_path, categories=[make_category(1)], products=[laptop])
    assert collect_sorted_rows(
        jobs.products_by_spec(spark, input_dir, display_size=15.6), "productid"
    ) == [(1,)]


def test_published_reports_are_sorted_by_rank_and_overwrite_previous_output(
    spark, tmp_path, sample_dir, empty_dir
):
    row_counts = dict(
        collect_sorted_rows(
            jobs.publish_reports(spark, sample_dir("sf0.001"), tmp_path)
        )
    )
    store = Store(spark, tmp_path)
    assert len(store.tables) == 10
    (report_dir,) = store.folders("category_by_price")
    prices = pq.read_table(report_dir)["product_price"].to_pylist()
    assert len(prices) == row_counts[6] > 1
    assert prices == sorted(prices)

    jobs.publish_reports(spark, empty_dir, tmp_path)
    assert Store(spark, tmp_path).read("category_by_price").isEmpty()
