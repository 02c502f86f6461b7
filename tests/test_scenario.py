"""End-to-end tests of a shop's first day, from empty tables to reviews, against hand-computed values."""

from __future__ import annotations

from datetime import date, datetime
from itertools import count

import pytest

from tests.comparing import collect_sorted_rows
from tests.making import (
    make_change,
    make_customer,
    create_df,
    insert,
    make_order_line,
    make_password_request,
    write_tables,
)
from tillhouse import Shop, Store, jobs
from tillhouse.operators import lookups

OPENING_DAY = datetime(2023, 5, 20, 9)

CATEGORIES = ["Smartphone", "Tablet", "Laptop", "Smartwatch", "Accessory"]

# Manufacturer, memory, display size, list price, discount and stock of the products under test.
# Other IDs up to 28 are placeholders. Each category has five consecutive IDs; the last has eight.
PRODUCTS = {
    1: ("Velmoq", 8, 6.7, 29_990_000, 10, 1944),
    2: ("Tarnuvi", 12, 6.9, 44_490_000, 24, 2999),
    3: ("Ozmiru", 12, 6.8, 19_990_000, 0, 7999),
    5: ("Brevqo", 4, 6.51, 3_990_000, 12, 887),
    6: ("Tarnuvi", 8, 14.6, 30_990_000, 0, 595),
    7: ("Velmoq", 4, 10.2, 8_390_000, 10, 7595),
    8: ("Velmoq ", 8, 12.9, 29_990_000, 3, 5775),
    9: ("Ilvrek", 4, 9, 4_590_000, 8, 2598),
    10: ("Ozmiru", 4, 10.36, 7_990_000, 0, 822),
    11: ("Ilvrek", 8, 15.6, 35_490_000, 9, 555),
    12: ("Velmoq", 8, 13.3, 18_990_000, 0, 675),
    13: ("Cedhul", 8, 14, 12_990_000, 24, 2781),
    14: ("Praosk", 8, 15.6, 16_490_000, 9, 2672),
    15: ("Kaejex", 8, 15.6, 18_990_000, 15, 1406),
    17: ("Velmoq", None, 1.32, 7_490_000, 16, 827),
    20: ("Velmoq", None, 1.92, 23_990_000, 16, 614),
    21: ("Qessal", None, None, 1_600_000, 20, 19944),
    23: ("Tebruv", None, None, 1_390_000, 7, 3783),
}
NAMES = {2: "Tarnuvi Pleat X4 5G", 7: "uSlab 9", 8: "uSlab Pro", 10: "Ozmiru Slab Air"}
BUYERS = [1, 2, 3, 4, 5, 6, 6, 6]
LINES = {
    1: {7: 3, 21: 1},
    2: {5: 2},
    3: {3: 1},
    4: {7: 1, 6: 2},
    5: {1: 1, 6: 1, 23: 1},
}
CARTS = {1: [3, 2], 2: [15], 3: [13], 4: [7, 16], 5: [21, 5, 8]}
RATINGS = {
    1: {7: 5, 9: 4},
    2: {5: 3},
    3: {3: 5},
    4: {7: 5, 4: 3, 6: 5},
    5: {1: 1, 6: 4, 23: 5},
}


def make_first_day_inserts() -> list[dict]:
    row_ids, rows = count(1), []

    def add_insert(table: str, ids: dict | None = None, **fields) -> None:
        string_fields = {
            name: str(value) for name, value in fields.items() if value is not None
        }
        rows.append(
            insert(next(row_ids), table, ts=OPENING_DAY, **(ids or {}), **string_fields)
        )

    for name in CATEGORIES:
        add_insert("categories", category_name=name)
    for customerid in range(1, 7):
        add_insert("customers", **make_customer(customerid) | {"customerid": None})
    for productid in range(1, 29):
        columns = (
            "manufacturer",
            "memory",
            "display_size",
            "original_price",
            "discount",
            "stock",
        )
        values = PRODUCTS.get(productid, ("Zelnuq", None, None, 500_000, None, 10))
        add_insert(
            "products",
            {"categoryid": min((productid + 4) // 5, 5)},
            product_name=NAMES.get(productid, f"Item {productid}"),
            import_price=1000,
            **dict(zip(columns, values)),
        )
    for buyer_id in BUYERS:
        add_insert(
            "orders",
            {"customerid": buyer_id},
            payment_method="COD" if buyer_id <= 3 else None,
        )
    for owner_id in range(1, 6):
        for productid, quantity in LINES[owner_id].items():
            add_insert(
                "orderlines",
                {"orderid": owner_id, "productid": productid},
                quantity=quantity,
            )
        for productid in CARTS[owner_id]:
            add_insert(
                "cartlines",
                {"customerid": owner_id, "productid": productid},
                quantity=2,
            )
        for productid, rating in RATINGS[owner_id].items():
            add_insert(
                "feedback",
                {"customerid": owner_id, "productid": productid},
                rate=rating,
            )
    return rows


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("shop"))
    status_changes_dir = str(tmp_path_factory.mktemp("sweep"))
    input_dir = write_tables(
        tmp_path_factory.mktemp("data"),
        inserts=make_first_day_inserts(),
        changes=[
            make_change(1, "orderlines", old=make_order_line(1, 7, 3)),
            make_change(
                2,
                "orderlines",
                old=make_order_line(1, 21, 1),
                new=make_order_line(1, 9, 5),
            ),
        ],
        # The passwords are dummy test values.
        passwords=[make_password_request(1, "user1", "token-a", "token-b")],
    )
    for job in (
        jobs.load_categories,
        jobs.load_customers,
        jobs.load_products,
        jobs.load_orders,
        jobs.load_orderlines,
        jobs.load_cartlines,
        jobs.replay_change_log,
    ):
        job(spark, input_dir, store_dir)
    jobs.advance_order_status(spark, store_dir, status_changes_dir, first_seq=3)
    jobs.replay_change_log(spark, status_changes_dir, store_dir)
    jobs.load_feedback(spark, input_dir, store_dir)
    jobs.guarded_update(spark, input_dir, store_dir)
    return store_dir


def test_order_totals_and_status(spark, shop_dir):
    orders_df = Store(spark, shop_dir).read("orders")
    assert collect_sorted_rows(orders_df, "orderid", "order_price", "order_count") == [
        (1, 21_114_000, 1),
        (2, 7_022_400, 1),
        (3, 19_990_000, 1),
        (4, 69_531_000, 2),
        (5, 59_273_700, 3),
        (6, 0, 0),
        (7, 0, 0),
        (8, 0, 0),
    ]
    assert set(collect_sorted_rows(orders_df, "order_status")) == {("delivered",)}


def test_customer_totals_cart_counts_and_passwords(spark, shop_dir):
    customers_df = Store(spark, shop_dir).read("customers")
    assert collect_sorted_rows(
        customers_df, "customerid", "total_paid", "cart_count", "password"
    ) == [
        (1, 21_114_000, 2, "token-b"),
        (2, 7_022_400, 1, "token-a"),
        (3, 19_990_000, 1, "token-a"),
        (4, 69_531_000, 2, "token-a"),
        (5, 59_273_700, 3, "token-a"),
        (6, 0, 0, "token-a"),
    ]


def test_stock_reflects_order_lines(spark, shop_dir):
    changed_products_df = (
        Store(spark, shop_dir)
        .read("products")
        .filter("total_sale <> 0 OR stock <> opening_stock")
    )
    assert collect_sorted_rows(
        changed_products_df, "productid", "total_sale", "stock"
    ) == [
        (1, 1, 1943),
        (3, 1, 7998),
        (5, 2, 885),
        (6, 3, 592),
        (7, 1, 7594),
        (9, 5, 2593),
        (23, 1, 3782),
    ]


def test_reviews_with_missing_or_deleted_purchases_are_quarantined(spark, shop_dir):
    store = Store(spark, shop_dir)
    assert (
        collect_sorted_rows(store.read("feedback"), "purchased_date")
        == [(OPENING_DAY.date(),)] * 8
    )
    quarantined_rows = collect_sorted_rows(
        store.read("feedback_quarantine"), "customerid", "productid", "outcome"
    )
    assert quarantined_rows == [(1, 7, "unverified"), (4, 4, "unverified")]


@pytest.mark.parametrize(
    ("report", "productids"),
    [
        ("products_by_spec", [14, 15]),
        ("category_sales_ranking", [16, 17, 18, 19, 20]),
        ("product_reviews", []),
        ("cheapest_by_manufacturer", [17]),
        ("category_by_price", [13, 14, 15, 12, 11]),
        ("products_by_name_and_size", [7, 8]),
        ("category_sales_with_stock", [21, 22, 24, 25, 26, 27, 28, 23]),
        ("sold_out_products", []),
    ],
)
def test_product_reports(spark, shop_dir, report, productids):
    result_df = getattr(jobs, report)(spark, shop_dir)
    columns = [
        name for name in ("sort_position", "productid") if name in result_df.columns
    ]
    assert [row[-1] for row in collect_sorted_rows(result_df, *columns)] == productids


def test_category_order_and_review_reports(spark, shop_dir):
    assert collect_sorted_rows(jobs.category_list(spark, shop_dir)) == [
        (name,) for name in sorted(CATEGORIES)
    ]
    assert collect_sorted_rows(jobs.largest_order(spark, shop_dir), "orderid") == [(4,)]
    reviews_df = jobs.product_reviews(spark, shop_dir, product_name="Item 6")
    assert collect_sorted_rows(reviews_df, "fullname", "rate") == [
        ("First Last4", "5*"),
        ("First Last5", "4*"),
    ]


def test_lookups(spark, shop_dir):
    shop = Shop.open(spark, shop_dir)
    history_df = lookups.purchase_history(
        shop, create_df(spark, "username STRING", [("user1",)])
    )
    assert collect_sorted_rows(history_df) == [
        ("user1", 1, date(2023, 5, 20), 1, 21_114_000, "delivered", "COD", 1)
    ]
    best_sellers_df = lookups.best_sellers(
        shop, create_df(spark, "category_name STRING", [("Smartphone",)])
    )
    assert [
        row[1]
        for row in collect_sorted_rows(best_sellers_df, "sort_position", "productid")
    ] == [5, 1, 3, 2, 4]
