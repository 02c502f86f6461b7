"""Read exported tables and logs with their declared schemas.

In a data directory, table `orders` is `shop_orders.parquet` and a log is `<log name>.parquet`. Each
may be a single Parquet file or a directory of Parquet files.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schema import BIGINT, INT, SMALLINT, Log, Table
from tillhouse.sources import files
from tillhouse.sources.store import Store

# (stored, declared) type pairs that the Parquet reader widens losslessly.
_WIDENINGS = {(SMALLINT, INT), (SMALLINT, BIGINT), (INT, BIGINT)}


class SchemaMismatchError(ValueError):
    """A declared column is missing from the stored files or has an incompatible type."""


def verify_schema(spark: SparkSession, path: str, expected_schema: StructType) -> None:
    """Validate the schema in a Parquet footer against the expected schema.

    Without this, Spark reads a missing column as nulls and detects type mismatches only mid-job.
    """
    actual_types = {
        column.name: column.dataType for column in spark.read.parquet(path).schema
    }
    errors = []
    for column in expected_schema:
        actual = actual_types.get(column.name)
        expected = column.dataType
        if actual is None:
            errors.append(f"column '{column.name}' is missing")
        elif actual != expected and (actual, expected) not in _WIDENINGS:
            errors.append(
                f"column '{column.name}' is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{path}: {'; '.join(errors)}")


def read_export(
    spark: SparkSession, data_dir: str, table: Table, verify: bool = False
) -> DataFrame:
    """Read an exported table, without derived columns."""
    path = files.join(data_dir, f"shop_{table.name}.parquet")
    if verify:
        verify_schema(spark, path, table.export_schema)
    return spark.read.schema(table.export_schema).parquet(path)


def read_log(spark: SparkSession, data_dir: str, log: Log) -> DataFrame:
    """Read a raw log without deduplicating redelivered rows.

    `data_dir` may also be the output of a job that emits this log.
    """
    store = Store(spark, data_dir)
    if log.name in store:
        return store.read(log.name)
    return spark.read.schema(log.schema).parquet(
        files.join(data_dir, f"{log.name}.parquet")
    )


def read_new_files(
    spark: SparkSession, data_dir: str, log: Log, known_fingerprints: Collection[int]
) -> tuple[DataFrame, list[int]]:
    """Return the rows of log files not in `known_fingerprints`, and the fingerprints of all files.

    A fingerprint hashes the path, size and modification time, so an overwritten file counts as new.
    """
    if log.name in Store(spark, data_dir):
        return read_log(spark, data_dir, log), []
    path = files.join(data_dir, f"{log.name}.parquet")
    listing = spark.read.format("binaryFile").load(path)
    paths_by_fingerprint = dict(
        listing.selectExpr("xxhash64(path, length, modificationTime)", "path").collect()
    )
    new_paths = [
        paths_by_fingerprint[fp]
        for fp in paths_by_fingerprint.keys() - set(known_fingerprints)
    ]
    if len(new_paths) == len(paths_by_fingerprint):
        return read_log(spark, data_dir, log), list(paths_by_fingerprint)
    if not new_paths:
        return read_log(spark, data_dir, log).limit(0), list(paths_by_fingerprint)
    reader = spark.read.schema(log.schema).option("basePath", path)
    return reader.parquet(*map(files.literal_pattern, new_paths)), list(
        paths_by_fingerprint
    )


def stream_log(
    spark: SparkSession, data_dir: str, log: Log, files_per_batch: int | None = None
) -> DataFrame:
    """Read a log as a stream that picks up every file added to its directory."""
    path = files.join(data_dir, f"{log.name}.parquet")
    if files.is_file(spark, path):
        # The streaming file source requires a directory or glob, so match a single file by glob.
        path = files.build_glob_pattern(data_dir, f"{{{log.name}.parquet}}")
    reader = spark.readStream.schema(log.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
