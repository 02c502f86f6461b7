"""Running aggregates and row numbers must match window functions regardless of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tillhouse.operators.ordered import (
    running_max,
    running_min,
    numbered,
    previous_non_null,
    total,
    with_running_aggregates,
)


@pytest.fixture
def rows(spark, as_if_large) -> DataFrame:
    """Return skewed data: 50% on one key, 25% on a null key, and a long run of null values."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 13 END AS key",
        "IF(id % 5 = 0 AND id NOT BETWEEN 500 AND 2500, hash(id) % 100, NULL) AS value",
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_window_functions(rows, by):
    value = F.col("value")
    result_df = with_running_aggregates(
        rows,
        by,
        ["id"],
        a=total(value),
        b=running_max(value),
        c=running_min(value),
        d=previous_non_null(value),
    )
    running_window = Window.partitionBy(*by).orderBy("id")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = [
        agg_func(value).over(running_window) for agg_func in (F.sum, F.max, F.min)
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        rows.select("*", *expected_cols, F.last(value, True).over(preceding_window))
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_row_numbers_match_window_function(rows, by):
    order_by = [F.desc_nulls_first("value"), "id"]
    expected_col = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    assert collect_sorted_rows(
        numbered(rows, "place", order_by, by)
    ) == collect_sorted_rows(rows.select("*", expected_col))


def test_skewed_key_is_split_across_partitions(rows):
    result_df = with_running_aggregates(
        rows, ["key"], ["id"], so_far=total(F.col("value"))
    )
    skewed_key_df = result_df.withColumn("task", F.spark_partition_id()).filter(
        "key = 7"
    )
    assert (
        len(
            {
                partition_id
                for partition_id, _ in collect_sorted_rows(
                    skewed_key_df, "task", "so_far"
                )
            }
        )
        > 1
    )
