"""Run every job on sample, edge-case and empty tables, comparing with reference SQL where available."""

from __future__ import annotations

import pytest

from tests.comparing import assert_matches_sql
from tillhouse import jobs
from tillhouse.portable_sql import portable_sql

JOBS_WITH_SQL = [name for name in jobs.__all__ if portable_sql(getattr(jobs, name))]

# These jobs report counts, so they return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"build_shop": 22, "publish_reports": 10, "typed_scan": 44}


def comparison(spark, data_dir):
    def run_case(folder, name):
        job = getattr(jobs, name)
        assert_matches_sql(job(spark, data_dir), job, data_dir)

    return run_case


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, side_by_side, sample_dir, name):
    side_by_side(comparison(spark, sample_dir("sf0.001")))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_without_cross_join(
    spark, side_by_side, settings, odd_dir, name
):
    settings(
        {
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    side_by_side(comparison(spark, odd_dir))


@pytest.mark.parametrize("name", jobs.__all__)
def test_handles_empty_input(spark, side_by_side, empty_dir, name):
    rows = side_by_side(
        lambda folder, name: getattr(jobs, name)(spark, empty_dir).collect()
    )
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
