"""Small edge-case scenarios for each rule, with manually calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.making import (
    make_cart_line,
    make_category,
    make_change,
    make_customer,
    insert,
    make_order_line,
    at_minute,
    make_order,
    make_product,
    make_review,
    write_tables,
)
from tillhouse import jobs

MAY, JUNE, JULY = (date(2023, month, 1) for month in (5, 6, 7))
MAY_10 = date(2023, 5, 10)
HOUR = 60
DAY = 24 * 60
TICK = timedelta(microseconds=1)


def make_sale_change(
    seq: int, ts, orderid: int = 1, productid: int = 1, quantity: int = 1
) -> dict:
    return make_change(
        seq, "orderlines", new=make_order_line(orderid, productid, quantity), ts=ts
    )


def make_delivery_change(seq: int, orderid: int, hours: float) -> dict:
    return make_change(
        seq,
        "orders",
        make_order(orderid, status=None),
        make_order(orderid),
        ts=at_minute(hours * HOUR),
    )


# Maps each job name to its input tables and expected rows.
SCENARIOS = {
    "check_not_null": (
        {
            "inserts": [
                *[insert(1, "orderlines", productid=1)] * 2,
                insert(2, "orders"),
                insert(3, "orders", payment_method=None),
                insert(4, "categories", category_name=""),
                insert(5, "Orders", order_date=None),
            ]
        },
        [
            (1, "orderid", "orderlines"),
            (1, "quantity", "orderlines"),
            (3, "payment_method", "orders"),
        ],
    ),
    "check_rules": (
        {
            "inserts": [
                insert(1, "customers", gender="f", cart_count="-1"),
                insert(2, "customers", gender="M ", cart_count="0"),
                insert(
                    3, "products", original_price="5", import_price="5", discount="100"
                ),
                insert(
                    4, "products", original_price="5", import_price=None, discount="99"
                ),
                insert(5, "orders", order_status="Delivered", payment_method="COD "),
                insert(6, "orderlines", quantity="0"),
                insert(7, "cartlines", quantity="-1"),
                insert(8, "cartlines", quantity="none"),
                insert(9, "feedback", rate="6", media1="gif", media2=""),
                insert(10, "feedback", rate="1", media1="video"),
            ]
        },
        [
            *[(1, rule, "customers") for rule in ("gender", "cart_count")],
            *[(3, rule, "products") for rule in ("original_price", "discount")],
            *[(5, rule, "orders") for rule in ("order_status", "payment_method")],
            (6, "quantity", "orderlines"),
            (7, "quantity", "cartlines"),
            *[(9, rule, "feedback") for rule in ("rate", "media1", "media2")],
        ],
    ),
    "check_unique": (
        {
            "customers": [make_customer(1)],
            "inserts": [
                insert(1, "customers", username="user1"),
                *[insert(2, "customers", username="User1")] * 2,
                *[insert(n, "cartlines", customerid=1, productid=2) for n in (4, 3)],
                *[insert(n, "orderlines", productid=2) for n in (5, 6)],
            ],
        },
        [("customers", "user1", 1, 1, 1), ("cartlines", "1:2", 0, 2, 3)],
    ),
    "check_foreign_keys": (
        {
            "products": [make_product(1)],
            "orders": [make_order(1, None)],
            "orderlines": [make_order_line(1, 1), make_order_line(8, 9)],
        },
        [
            ("products", "categoryid", "1", 1),
            ("orderlines", "orderid", "8:9", 8),
            ("orderlines", "productid", "8:9", 9),
        ],
    ),
    "assign_ids": (
        {
            "orders": [make_order(2), make_order(7)],
            "inserts": [
                *(insert(n, "orders") for n in (9, 3, 9)),
                insert(5, "products"),
            ],
        },
        [(3, "orders", 8), (9, "orders", 9), (5, "products", 1)],
    ),
    "stream_hourly_sales": (
        {
            "products": [make_product(1, 199, discount=10)],
            "changes": [
                make_sale_change(1, at_minute(HOUR) - TICK, quantity=2),
                make_change(
                    2, "orderlines", old=make_order_line(1, 1, 3), ts=at_minute(HOUR)
                ),
                make_change(
                    3,
                    "orderlines",
                    make_order_line(1, 1),
                    make_order_line(2, 1),
                    ts=at_minute(2 * HOUR),
                ),
                make_sale_change(4, at_minute(3 * HOUR), productid=9),
            ],
        },
        [(JULY, 0, 1, 2, 180), (JULY, 1, 1, -3, -270), (JULY, 2, 1, 0, 0)],
    ),
    "largest_order_per_month": (
        {
            "products": [make_product(1), make_product(2)],
            "orders": [
                make_order(1),
                make_order(2, None),
                make_order(3),
                make_order(4, order_date=JUNE),
            ],
            "orderlines": [
                make_order_line(1, 1, 2),
                make_order_line(2, 1),
                make_order_line(2, 2),
                make_order_line(3, 1),
                make_order_line(4, 9),
            ],
        },
        [(MAY, 1, 1, 2000, 1), (MAY, 2, None, 2000, 2), (JUNE, 4, 1, 0, 0)],
    ),
    "top_sellers_per_month": (
        {
            "products": [make_product(n) for n in range(1, 13)],
            "orders": [make_order(1, status=None)],
            "orderlines": [
                *(make_order_line(1, n, 1 + (n == 12)) for n in range(1, 14)),
                make_order_line(9, 11, 50),
            ],
        },
        [
            (MAY, 1, 1, 12, "Item 12", 2),
            *((MAY, 1, n + 1, n, f"Item {n}", 1) for n in range(1, 10)),
        ],
    ),
    "monthly_category_margin": (
        {
            "categories": [make_category(1)],
            "products": [
                make_product(1, discount=60),
                make_product(2, discount=50),
                make_product(3, categoryid=9),
            ],
            "orders": [make_order(1), make_order(2, status="in transit")],
            "orderlines": [
                make_order_line(1, 1, 2),
                make_order_line(1, 2),
                make_order_line(1, 3),
                make_order_line(2, 1),
            ],
        },
        [
            (MAY, 1, "Laptop", 1, 3, 1300, 1700, -200, 2),
            (MAY, 9, None, 1, 1, 1000, 0, 500, 0),
        ],
    ),
    "product_rating_summary": (
        {
            "products": [make_product(1), make_product(2)],
            "orders": [make_order(1), make_order(2, order_date=JUNE), make_order(3, 2)],
            "orderlines": [make_order_line(n, 1) for n in (1, 2, 3)],
            "feedback": [
                make_review(1, 1, 2, feedback_date=MAY_10, media2="image"),
                make_review(2, 1, 3, feedback_date=MAY),
                make_review(9, 1, 4),
            ],
        },
        [(1, 3, 3.0, 1, 1, 2, 1), (2, 0, None, 0, 0, 0, 0)],
    ),
    "cart_stock_shortfall": (
        {
            "products": [
                make_product(1),
                make_product(2),
                make_product(3, opening_stock=None),
            ],
            "orderlines": [make_order_line(1, 1, 105), make_order_line(1, 2, 98)],
            "cartlines": [
                make_cart_line(customerid, productid)
                for customerid in (1, 2)
                for productid in (1, 2, 3)
            ],
        },
        [(1, -5, 2, 2, 2, 2000)],
    ),
    "customer_spend_ranking": (
        {
            "products": [make_product(1)],
            "customers": [make_customer(n) for n in range(1, 6)],
            "orders": [
                *(make_order(n, n) for n in range(1, 5)),
                make_order(5, 5, None),
                make_order(6, None),
            ],
            "orderlines": [
                make_order_line(n, 1, units)
                for n, units in enumerate([3, 2, 2, 1, 9, 9], start=1)
            ],
        },
        [
            (1, 3000, 1, 0.375),
            (2, 2000, 2, 0.875),
            (3, 2000, 2, 0.875),
            (4, 1000, 4, 1),
            (5, 0, 5, 1),
        ],
    ),
    "delivery_lead_times": (
        {
            "changes": [
                *(
                    make_change(
                        n, "orders", new=make_order(n, status=None), ts=at_minute(0)
                    )
                    for n in (1, 2, 3)
                ),
                *(
                    make_delivery_change(*event)
                    for event in [(4, 1, 1), (5, 2, 4), (6, 2, 99), (7, 8, 5)]
                ),
            ]
        },
        [(MAY_10, "COD", 3, 2, 2.5, 4.0)],
    ),
    "price_change_impact": (
        {
            "changes": [
                make_change(
                    1,
                    "products",
                    make_product(1),
                    make_product(1, discount=10),
                    ts=at_minute(3 * DAY),
                ),
                make_change(
                    2, "products", make_product(1), make_product(1, import_price=1)
                ),
                *(
                    make_sale_change(3 + n, at_minute(n * 3 * DAY), quantity=10**n)
                    for n in range(3)
                ),
                *(
                    make_sale_change(
                        6 + n, at_minute(n * 3 * DAY) - TICK, quantity=2 * 10**n
                    )
                    for n in range(3)
                ),
            ]
        },
        [(1, 1, 1000, 900, 21, 210)],
    ),
    "cart_conversion": (
        {
            "orders": [make_order(1), make_order(2, None)],
            "changes": [
                *(
                    make_change(
                        n, "cartlines", new=make_cart_line(1, n), ts=at_minute(0)
                    )
                    for n in range(1, 6)
                ),
                make_sale_change(11, at_minute(0)),
                make_sale_change(12, at_minute(DAY), productid=2),
                make_sale_change(13, at_minute(DAY) + TICK, productid=3),
                make_sale_change(14, at_minute(0) - TICK, productid=4),
                make_sale_change(15, at_minute(1), orderid=2, productid=5),
            ],
        },
        [
            (1, 1, 1, 1.0),
            (2, 1, 1, 1.0),
            (3, 1, 0, 0.0),
            (4, 1, 0, 0.0),
            (5, 1, 0, 0.0),
        ],
    ),
    "reconcile_stock": (
        {
            "products": [make_product(1), make_product(2)],
            "orderlines": [make_order_line(1, 1, 5)],
            "changes": [
                make_change(1, "orderlines", old=make_order_line(1, 1, 2)),
                make_sale_change(2, at_minute(2), productid=2),
            ],
        },
        [(1, 3, 0, 3)],
    ),
    "reconcile_cart_counts": (
        {
            "customers": [make_customer(1), make_customer(2)],
            "cartlines": [make_cart_line(1, 1)],
            "changes": [
                make_change(n, "cartlines", new=make_cart_line(n, 1)) for n in (1, 2)
            ],
        },
        [(1, 2, 1, 1)],
    ),
    "audit_change_log": (
        {
            "orderlines": [make_order_line(1, 1), make_order_line(1, 2)],
            "changes": [
                make_change(1, "orderlines", old=make_order_line(1, 3)),
                make_change(
                    2, "orderlines", make_order_line(1, 1, 7), make_order_line(1, 1, 8)
                ),
                make_change(
                    3, "orderlines", make_order_line(1, 1, 8), make_order_line(1, 2)
                ),
                make_change(4, "orderlines", old=make_order_line(1, 2)),
                make_change(5, "products", new=make_product(1)),
            ],
        },
        [
            (1, "orderlines", "missing_row"),
            (2, "orderlines", "stale_image"),
            (3, "orderlines", "key_taken"),
            (5, "products", "malformed"),
        ],
    ),
    "daily_order_backlog": (
        {
            "orders": [
                make_order(n, status="new order", order_date=date(2023, 6, 27 + n))
                for n in (1, 2)
            ],
            "changes": [
                make_change(2, "orders", old=make_order(1), ts=at_minute(0)),
                make_change(
                    1,
                    "orders",
                    make_order(1),
                    make_order(1, status="in transit"),
                    ts=at_minute(2 * DAY),
                ),
            ],
        },
        [
            (date(2023, 7, day), *metrics)
            for day in (1, 3)
            for metrics in [
                ("new order", 1, date(2023, 6, 29), day + 1.0),
                ("order placed", 0, None, None),
                ("in transit", 0, None, None),
            ]
        ],
    ),
    "cohort_retention": (
        {
            "products": [make_product(1)],
            "customers": [make_customer(1), make_customer(2)],
            "orders": [
                make_order(1),
                make_order(2, 2, None),
                make_order(3, order_date=JULY),
                make_order(4, 9),
            ],
            "orderlines": [make_order_line(n, 1, n) for n in range(1, 5)],
        },
        [(MAY, 0, 2, 2, 1.0, 1000, 1000), (MAY, 2, 2, 1, 0.5, 3000, 4000)],
    ),
}


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario_returns_expected_rows(spark, side_by_side, name):
    def run_case(folder, name):
        return collect_sorted_rows(
            getattr(jobs, name)(spark, write_tables(folder, **SCENARIOS[name][0]))
        )

    assert side_by_side(run_case) == sort_rows(SCENARIOS[name][1])
