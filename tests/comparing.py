"""Compare Spark results with each other and with the output of a job's equivalent SQL query."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.portable_sql import portable_sql


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(query))


def _row_counts(table: pa.Table) -> Counter:
    def normalize(value):
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(
        zip(*[map(normalize, column.to_pylist()) for column in table.columns])
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    actual_counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sort_rows(extra)[:3]}; "
        f"{len(missing)} missing rows, such as {sort_rows(missing)[:3]}"
    )


def assert_matches_sql(result: DataFrame, job: Callable, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(portable_sql(job), data_dir))


def get_shuffle_records_written(spark: SparkSession) -> int:
    """Return the cumulative number of shuffle records written by the session's tasks."""
    return _get_task_counter(spark, "shuffleRecordsWritten")


def get_input_records_read(spark: SparkSession) -> int:
    """Return the cumulative number of records read from files by the session's tasks."""
    return _get_task_counter(spark, "recordsRead")


def _get_task_counter(spark: SparkSession, name: str) -> int:
    context = spark.sparkContext._jsc.sc()
    executor_source = context.env().metricsSystem().getSourcesByName("executor").head()
    return executor_source.metricRegistry().counter(name).getCount()
