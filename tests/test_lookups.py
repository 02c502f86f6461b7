"""Tests for keyword search and the four lookups registered as SQL table functions."""

from __future__ import annotations

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.making import (
    make_category,
    make_customer,
    create_df,
    make_order_line,
    make_order,
    make_product,
    write_tables,
)
from tillhouse import Shop, jobs
from tillhouse.operators import lookups

TEXTS = st.text("aAbé%_\\.*[ \n🙂", max_size=10)


def reference_like_match(keyword: str, name: str) -> bool:
    """Evaluate a case-insensitive LIKE '%keyword%' by tracking reachable positions in `name`."""
    name, positions, pattern = name.lower(), {0}, iter(f"%{keyword}%".lower())
    for char in pattern:
        if char == "%":
            positions = set(range(min(positions, default=len(name) + 1), len(name) + 1))
        else:
            literal = None if char == "_" else next(pattern) if char == "\\" else char
            positions = {
                i + 1 for i in positions if i < len(name) and literal in (None, name[i])
            }
    return len(name) in positions


def search(spark, names, keywords) -> list[tuple]:
    schema = (
        "productid BIGINT, product_name STRING, original_price BIGINT, discount INT"
    )
    products_df = create_df(
        spark, schema, [(n, name, 100, 0) for n, name in enumerate(names)]
    )
    keywords_df = create_df(
        spark, "keyword STRING", [(keyword,) for keyword in keywords]
    )
    matches_df = lookups.search_products(Shop.of(products=products_df), keywords_df)
    return collect_sorted_rows(matches_df, "keyword", "product_name")


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(TEXTS, min_size=40, max_size=40), st.sets(TEXTS, min_size=40, max_size=40)
)
def test_search_matches_brute_force_reference(spark, names, keywords):
    keywords = keywords | {name[1:] for name in names}
    expected = sorted(
        (keyword, name)
        for keyword in keywords
        for name in names
        if reference_like_match(keyword, name)
    )
    assert search(spark, names, keywords) == expected


def test_search_handles_wildcards_and_escapes(spark):
    assert search(
        spark, ["a_b", "axb", "50%"], ["a_b", "a\\_b", "a\\xb", "50\\", "5\\", None]
    ) == [
        ("50\\", "50%"),
        ("a\\_b", "a_b"),
        ("a\\xb", "axb"),
        ("a_b", "a_b"),
        ("a_b", "axb"),
    ]


def test_search_handles_long_keywords_and_many_wildcards(spark):
    name, pattern = "a" * 9000, "a%" * 40
    assert search(spark, [name], [pattern, pattern + "b", name + "_"]) == [
        (pattern, name)
    ]


@pytest.fixture
def registered(spark, tmp_path) -> None:
    input_dir = write_tables(
        tmp_path,
        categories=[make_category(1)],
        products=[make_product(1, product_name="It's 100%"), make_product(2, 500)],
        customers=[make_customer(1)],
        orders=[make_order(1), make_order(2, status=None, order_date=date(2023, 6, 1))],
        orderlines=[make_order_line(1, 2, 3)],
    )
    lookups.register_sql_functions(spark, Shop.open(spark, input_dir))


def test_sql_functions_accept_literals_and_preserve_row_order(spark, registered):
    def collect_column(call: str, column: str) -> list:
        return [row[column] for row in spark.sql(f"SELECT * FROM {call}").collect()]

    assert collect_column("search('ITEM')", "original_price") == [500]
    assert collect_column("search(NULL)", "original_price") == []
    assert collect_column("purchase_history('user1')", "order_price") == [0, 1500]
    assert collect_column("detail_order(1)", "subtotal_price") == [1500]
    assert collect_column("bestseller('Laptop')", "total_sale") == [3, 0]


def test_sql_arguments_are_safe_from_injection(spark, registered):
    def count_matches(keyword: str) -> int:
        return spark.sql("SELECT * FROM search(:keyword)", {"keyword": keyword}).count()

    assert count_matches("it's") == 1
    assert count_matches("' OR '' = '") == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_sql_functions_run_concurrently_on_two_datasets(
    spark, side_by_side, folder_of, tables
):
    def run_case(folder, tables):
        result_df = jobs.sql_table_functions(spark, folder_of(tables))
        assert_matches_sql(result_df, jobs.sql_table_functions, folder_of(tables))

    side_by_side(run_case)


def test_name_fragments_are_never_broadcast(spark, registered):
    keywords_query = "SELECT string(id) AS keyword FROM range(400000)"
    matches_df = spark.sql(f"SELECT * FROM ({keywords_query}), LATERAL search(keyword)")
    assert "Broadcast" not in matches_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "call",
    [
        "purchase_history('user1')",
        "VALUES 'a', 'b' AS t(u), LATERAL purchase_history(u)",
    ],
)
def test_username_filter_is_applied_before_order_aggregation(spark, registered, call):
    plan = (
        spark.sql(f"SELECT order_price FROM {call}")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    above_agg, below_agg = plan.split("sum(order_price", 1)
    assert "username" not in above_agg and re.search(
        r"\(cast\(username#\d+ as binary\) =", below_agg
    )


def test_standard_report_runs_as_plain_sql_over_views(spark, odd_dir):
    query = """
        SELECT productid, product_name, product_price, original_price, manufacturer,
            total_sale, stock
        FROM products WHERE stock = 0
    """
    assert_matches_sql(
        jobs.sql_shop_views(spark, odd_dir, query), jobs.sold_out_products, odd_dir
    )
