"""Approximate jobs must stay within their documented error bounds of the exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from tests.comparing import collect_sorted_rows, run_sql
from tests.making import add_file, make_change, make_order_line, at_minute, write_tables
from tillhouse import Shop, Store, jobs


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, odd_dir, sample_dir) -> str:
    return odd_dir if request.param == "odd" else sample_dir(request.param)


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(
        """
        SELECT
            categoryid, date_trunc('month', order_date)::DATE AS month, list(customerid) AS buyers
        FROM shop_orderlines JOIN shop_orders USING (orderid) JOIN shop_products USING (productid)
        WHERE customerid IS NOT NULL
        GROUP BY ALL ORDER BY categoryid, month
        """,
        data_dir,
    ).to_pylist()
    cumulative_buyers = defaultdict(set)
    for expected, row in zip(
        exact_rows,
        collect_sorted_rows(jobs.approx_distinct_buyers(spark, data_dir)),
        strict=True,
    ):
        assert row[:3] == (
            expected["categoryid"],
            expected["month"],
            len(expected["buyers"]),
        )
        cumulative_buyers[row[0]].update(expected["buyers"])
        exact_counts = (len(set(expected["buyers"])), len(cumulative_buyers[row[0]]))
        assert row[3:] == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_order_value_quantiles_are_within_rank_error(spark, data_dir):
    values_by_group = defaultdict(list)
    orders_df = Shop.open(spark, data_dir).totalled_orders
    for order_date, method, value in collect_sorted_rows(
        orders_df, "order_date", "payment_method", "order_price"
    ):
        values_by_group[order_date.replace(day=1), method].append(value)

    estimates = collect_sorted_rows(jobs.approx_order_value_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(v)) for key, v in values_by_group.items()
    )
    for month, method, order_count, *quantiles in estimates:
        group_values = values_by_group[month, method]
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in group_values
            assert (
                sum(value < estimate for value in group_values)
                <= (probability + 0.002) * order_count + 1
            )
            assert (
                sum(value <= estimate for value in group_values)
                >= (probability - 0.002) * order_count - 1
            )


def test_finds_trending_products_with_bounded_summary_size(spark, tmp_path):
    rng = Random(4)
    sales = [(int(9000 ** rng.random()), rng.randint(1, 3)) for _ in range(15_000)]
    changes = [
        make_change(n, "orderlines", new=make_order_line(n, *sale), ts=at_minute(0))
        for n, sale in enumerate(sales)
    ]
    ignored_changes = [
        make_change(-1, "orderlines", new=make_order_line(1, 1, -500), ts=at_minute(0)),
        make_change(
            -2,
            "orderlines",
            make_order_line(1, 1),
            make_order_line(1, 8000, 500),
            ts=at_minute(0),
        ),
        make_change(
            -3, "orderlines", new=make_order_line(None, 8000, 500), ts=at_minute(0)
        ),
    ]
    input_dir = write_tables(
        tmp_path / "data", changes=changes[7000:] + ignored_changes
    )
    jobs.approx_trending_products(spark, input_dir, tmp_path / "out")
    add_file(input_dir, "changes", changes[:9000])
    trending_df = jobs.approx_trending_products(spark, input_dir, tmp_path / "out")

    estimated_units = dict(collect_sorted_rows(trending_df, "productid", "units"))
    exact_units = Counter()
    for productid, units in sales:
        exact_units[productid] += units
    error_bound = exact_units.total() / 1000
    assert {
        productid
        for productid, units in exact_units.items()
        if units >= 2 * error_bound
    } <= set(estimated_units)
    assert all(
        exact_units[p] >= error_bound and 0 <= exact_units[p] - units <= error_bound
        for p, units in estimated_units.items()
    )
    (summary,) = Store(spark, tmp_path / "out").read("day_summaries").collect()
    assert len(summary.counters) < 1000 < len(exact_units) and summary.undercount > 0
