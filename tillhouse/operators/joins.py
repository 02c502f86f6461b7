"""Join helpers for skewed keys and inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.tuning import repartition_for_compute
from tillhouse.schema import TEXT
from tillhouse.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Approximate number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 256

_BYTES_PER_VALUE = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame with a flat schema to check whether it is small enough to broadcast.

    Always returns False if broadcast joins are disabled in the session.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    string_cols = [column.name for column in df.schema if column.dataType == TEXT]
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols),
        F.lit(_BYTES_PER_VALUE * (len(df.columns) + 1)),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(keys: DataFrame) -> DataFrame | None:
    """Return `keys` with a broadcast hint, or None if it is too large to broadcast."""
    return F.broadcast(keys) if fits_broadcast(keys) else None


def make_key_prefilter(
    lookup_keys: DataFrame,
) -> Callable[[DataFrame, Sequence[str]], DataFrame]:
    """Build a broadcast semi-join filter that avoids shuffling a large table for a small batch.

    The filter takes a table and some columns of `lookup_keys`, and keeps at least the rows that
    match on them. If `lookup_keys` is too large to broadcast, it returns the table unchanged.
    """
    needs_dedup = not fits_broadcast(lookup_keys)
    if needs_dedup and not fits_broadcast(lookup_keys.distinct()):
        return lambda table, key: table

    def prefilter(table: DataFrame, key: Sequence[str]) -> DataFrame:
        keys = (
            lookup_keys.select(*key).distinct()
            if needs_dedup
            else lookup_keys.select(*key)
        )
        return table.join(F.broadcast(keys), list(key), "left_semi")

    return prefilter


def prefilter_by_keys(
    table: DataFrame, lookup_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply `make_key_prefilter` to a single table."""
    return make_key_prefilter(lookup_keys.select(*key))(table, key)


def isolate_skew_join(df: DataFrame) -> DataFrame:
    """Add a shuffle between a potentially skewed join and an aggregate or join on the same key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and nothing downstream relies on its partitioning. Operators on the same key would share
    a stage, which prevents the split. Apply this to the DataFrame passed between them.
    """
    return df.hint("rebalance")


def tiled_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames, salting hot many-to-many keys to spread their output across tasks.

    AQE detects skew from a task's input size, so it misses keys for which only the output is large.
    Each side of such a key is hashed into blocks, and each pair of left and right blocks is joined
    as a separate tile.
    """
    key, sides = list(key), {"left": left, "right": right}
    tagged_keys = [df.select(*key, F.lit(1).alias(side)) for side, df in sides.items()]
    hot_keys = materialize(
        union_by_name(tagged_keys)
        .groupBy(key)
        .agg(
            *[
                F.ceil(F.sum(side) / TILE_ROWS).alias(f"_{side}_blocks")
                for side in sides
            ]
        )
        .filter("_left_blocks * _right_blocks > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, key)

    def salt_side(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        salt = F.pmod(F.xxhash64(*df.columns), F.expr(f"coalesce(_{side}_blocks, 1)"))
        other_salts = F.expr(
            f"explode(sequence(0, coalesce(_{other_side}_blocks, 1) - 1))"
        )
        salted = df.join(hot_keys, key, "left").select(
            *df.columns, salt.alias(f"_{side}"), other_salts.alias(f"_{other_side}")
        )
        return repartition_for_compute(salted, *key, "_left", "_right").hint("merge")

    joined = salt_side("left", "right").join(
        salt_side("right", "left"), [*key, "_left", "_right"]
    )
    return joined.drop("_left", "_right")


def with_match_flag(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column for whether each row matches one of `keys`, which must be distinct."""
    joined = df.join(keys.withColumn(flag_col, F.lit(True)), keys.columns, "left")
    return joined.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
