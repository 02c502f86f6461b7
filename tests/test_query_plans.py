"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from tests.making import (
    add_file,
    create_df,
    make_order_line,
    make_order,
    make_product,
    make_review,
    write_tables,
)
from tillhouse import jobs
from tillhouse.operators import joins


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(jobs.products_by_spec(spark, sample_dir("sf0.001")))
    for pushed_filter in (
        "EqualTo(memory,8)",
        "EqualTo(display_size,15.60)",
        "EqualTo(category_name,Laptop)",
    ):
        assert pushed_filter in plan
    assert "ReadSchema: struct<productid:bigint,quantity:smallint>" in plan
    assert "import_price" not in plan


@pytest.mark.parametrize(
    "name", ["search_products", "sql_table_functions", "cart_conversion"]
)
def test_pattern_and_time_range_matching_use_equi_joins(spark, odd_dir, plan_of, name):
    plan = plan_of(getattr(jobs, name)(spark, odd_dir))
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_incoming_rows_for_all_tables_are_validated_in_one_scan(
    spark, odd_dir, plan_of
):
    assert plan_of(jobs.check_rules(spark, odd_dir)).count("ReadSchema") == 1


@pytest.mark.parametrize("name", ["derive_order_totals", "predict_ratings"])
def test_skewed_product_key_triggers_aqe_skew_join(
    spark, tmp_path, settings, as_if_large, plan_of, name
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        }
    )
    holdout_review = make_review(1, 1, feedback_date=make_order(1)["order_date"])
    input_dir = write_tables(
        tmp_path,
        products=[make_product(1)],
        orders=[make_order(1)],
        feedback=[holdout_review],
    )
    for start in range(4):
        ids = range(start + 2, 8000, 4)
        add_file(input_dir, "orderlines", [make_order_line(n, 1) for n in ids])
        add_file(input_dir, "feedback", [make_review(n, 1) for n in ids])
    assert "skew=true" in plan_of(getattr(jobs, name)(spark, input_dir))


def test_broadcasts_only_when_measured_size_is_within_limit(spark, monkeypatch):
    df, keys_df = spark.range(100), spark.range(10)
    assert joins.prefilter_by_keys(df, keys_df, ["id"]).count() == 10
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    assert joins.prefilter_by_keys(df, keys_df, ["id"]) is df
    assert not joins.fits_broadcast(create_df(spark, "keyword STRING", [("x" * 200,)]))
