"""Shard rows by jump consistent hashing (Lamping and Veach, 2014), using native Spark expressions.

A key's shard depends only on the key and the shard count; no hash ring or lookup table is needed.
Growing from n to n + 1 shards moves 1 / (n + 1) of the keys, all to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordered import numbered

# The paper's linear congruential generator (LCG) is key * LCG_MULTIPLIER + 1, modulo 2^64.
LCG_MULTIPLIER = 2862933555777941757

# A key needs about ln(n_shards) jumps. With 2^31 shards, the probability of exceeding this limit
# is below 1e-29.
_MAX_JUMPS = 96

_LOW_32_BITS_MASK = (1 << 32) - 1


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard index for a 64-bit key."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError(f"shards must be from 1 to 2^31 - 1, got {n_shards}")

    def make_state(key: Column, shard: Column, target: Column) -> Column:
        return F.struct(key.alias("key"), shard.alias("shard"), target.alias("target"))

    def jump(acc: Column, _: Column) -> Column:
        stride = float(1 << 31) / (F.shiftrightunsigned(acc.key, 33) + 1)
        next_state = make_state(
            _next_random(acc.key), acc.target, F.floor((acc.target + 1) * stride)
        )
        return F.when(acc.target < n_shards, next_state).otherwise(acc)

    def finalize(acc: Column) -> Column:
        limit_error = F.raise_error(F.lit(f"a key needs over {_MAX_JUMPS} jumps"))
        return F.when(acc.target < n_shards, limit_error).otherwise(
            acc.shard.cast("int")
        )

    zero = F.lit(0).cast("long")
    jumps = F.sequence(F.lit(1), F.lit(min(n_shards, _MAX_JUMPS)))
    return F.aggregate(jumps, make_state(_next_random(key), zero, zero), jump, finalize)


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard index for a key of any type. Null is a valid key."""
    return jump_hash(F.xxhash64(key), n_shards)


def with_shards(docs: DataFrame, n_shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row number within the shard.

    Slots are ordered by key, nulls first. Rows with the same key get the same shard and consecutive
    slots, ordered by content hash. No shard or key has to be processed by a single task. Text is
    not otherwise used, and existing `shard` or `slot` columns are replaced. Empty input returns
    no rows.
    """
    docs = docs.drop("shard", "slot")
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.col(key_col).alias("key"),
        shard_for_key(key_col, n_shards).alias("shard"),
    ).withColumn("content", F.xxhash64(F.col("row").cast("string")))
    indexed = numbered(keyed, "slot", ["key", "content"], by=["shard"])
    return indexed.select("row.*", "shard", (F.col("slot") - 1).alias("slot"))


def write_shards(sharded: DataFrame, out_dir: str) -> None:
    """Write `with_shards` output to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(out_dir)


def _next_random(key: Column) -> Column:
    """Advance the LCG, multiplying in 32-bit halves because long overflow fails in ANSI mode."""
    high = F.shiftrightunsigned(key, 32)
    low = key.bitwiseAND(_LOW_32_BITS_MASK)
    # Treating the multiplier's low half as negative keeps every product within 63 bits.
    mult_high = (LCG_MULTIPLIER >> 32) + 1
    mult_low = (LCG_MULTIPLIER & _LOW_32_BITS_MASK) - (1 << 32)
    result_low = low * mult_low + 1
    result_high = (
        F.shiftright(result_low, 32)
        + (high * mult_low).bitwiseAND(_LOW_32_BITS_MASK)
        + (low * mult_high).bitwiseAND(_LOW_32_BITS_MASK)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(
        result_low.bitwiseAND(_LOW_32_BITS_MASK)
    )
