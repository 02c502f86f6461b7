"""Read a corpus and join results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import apply_default_settings, ensure_required_settings
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize

# Cap the Arrow batch size: both the JVM and Python retain the memory used by the largest batch.
TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# With a key and one or two numeric columns, this many rows make a hash table of about 32 MB.
MAX_BROADCAST_ROWS = 250_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for long texts and read `<name>.parquet` from `data_dir`."""
    apply_default_settings(spark, TEXT_SPARK_CONF)
    return ensure_required_settings(spark).read.parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def row_key(doc_id: Column | str, *content: Column | str) -> Column:
    """Build a non-null 128-bit join key that is shared only by duplicate rows."""
    return F.struct(
        F.xxhash64(doc_id).alias("id"), F.xxhash64(*content).alias("content")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_key(
    docs: DataFrame, key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join `docs` on `key` to the first column of a narrow `results` table, then drop that column.

    `results` is broadcast if its row count is small enough, which avoids shuffling the texts.
    """
    results = materialize(results)
    result_key = results[results.columns[0]]
    if results.count() <= MAX_BROADCAST_ROWS:
        results = F.broadcast(results)
    return docs.join(results, key == result_key, how).drop(result_key)
