"""Helpers for tuning the physical plan without changing query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def repartition_for_compute(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition across all shuffle partitions before a high-fan-out or CPU-intensive step.

    Spark sizes tasks by their input, so a few small files would otherwise use only a few cores.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *partition_columns,
    )


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a task count that uses every core and limits each task to roughly `rows_per_task`."""
    return max(spark.sparkContext.defaultParallelism, -(-row_count // rows_per_task))


def break_codegen(df: DataFrame, column: str) -> DataFrame:
    """Exclude a very wide projection from whole-stage code generation.

    Whole-stage codegen would emit a single Java method, and the JVM does not JIT-compile methods
    over 8000 bytes. Adding a lambda, here the identity on `column`, makes Spark split the
    projection into many small methods.
    """
    return df.withColumn(
        column, F.expr(f"transform(array({column}), value -> value)[0]")
    )
