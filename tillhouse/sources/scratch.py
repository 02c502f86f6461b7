"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet tables, which survive executor loss, truncate the lineage of
iterative jobs and give the optimizer accurate size statistics. Only directories that this module
created during the current application are ever deleted.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.parallel import map_concurrently
from tillhouse.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A single-machine session that names none gets a temporary one. A cluster must name it, because
    every executor has to see the same files.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory that is deleted on application exit."""
    path = files.join(get_checkpoint_folder(spark), f"{label}-{uuid4().hex}")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return files.join(path, label)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to temporary Parquet files and read them back, using `spark` if given.

    The files are deleted when the enclosing `scratch_scope` exits, or else on application exit.
    """
    spark = spark or rows.sparkSession
    scope_dir = _scope_folder.get()
    path = (
        files.join(scope_dir, uuid4().hex)
        if scope_dir
        else new_scratch_folder(spark, "scratch")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so streaming jobs do not leak temp files."""
    scope_dir = files.join(get_checkpoint_folder(spark), f"scratch-{uuid4().hex}")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)


def distilled(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and immediately delete its intermediate files.

    These include anything `compute` materializes and its shuffle files, which Spark would
    otherwise retain until garbage collection triggers their cleanup.
    """
    outer_context = copy_context()
    with _shuffle_cleanup_enabled(spark), scratch_scope(spark):
        return outer_context.run(materialize, compute())


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup unless already configured, e.g. by an outer block."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
