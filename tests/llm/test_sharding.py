"""Test that shards match the published jump consistent hash and that slots are contiguous."""

from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import make_edge_case_documents
from tests.making import create_df
from tillhouse.llm import jobs
from tillhouse.llm.sharding import jump_hash, shard_for_key, with_shards, write_shards


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference(spark):
    rng = Random(1)
    shard_counts = [1, 2, 16, 1000, 2**31 - 1]
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    keys_df = create_df(spark, "key BIGINT", zip(keys))
    actual_df = keys_df.select(
        "key", *[jump_hash(F.col("key"), n).alias(f"of_{n}") for n in shard_counts]
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (key, *[reference_jump_hash(key, n) for n in shard_counts]) for key in keys
    )
    with pytest.raises(ValueError, match="shards must be"):
        jump_hash(F.col("key"), 0)


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark):
    shards_df = spark.range(17_000).select(
        shard_for_key("id", 16).alias("old"), shard_for_key("id", 17).alias("new")
    )
    ((target_shard, moved_count),) = collect_sorted_rows(
        shards_df.filter("old <> new").groupBy("new").count()
    )
    assert target_shard == 16 and 900 < moved_count < 1100


def test_manifest_matches_reference_for_edge_case_documents(spark, odd_corpus):
    expected = []
    for doc_id, text, _ in make_edge_case_documents():
        text_bytes = (text or "").encode()
        key = (
            42
            if doc_id is None
            else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
        )
        expected.append(
            (
                doc_id,
                len(text_bytes) + 1,
                zlib.crc32(text_bytes),
                "key",
                reference_jump_hash(key, 16),
                reference_jump_hash(key, 17),
            )
        )
    manifest_df = jobs.shard_manifest(spark, odd_corpus)
    assert collect_sorted_rows(manifest_df.drop("slot")) == sort_rows(expected)
    shard_sizes = Counter(row[4] for row in expected)
    expected_slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert collect_sorted_rows(manifest_df, "shard", "slot") == expected_slots


def test_written_slots_are_contiguous_and_sorted_with_hot_key(
    spark, tmp_path, as_if_large
):
    docs_df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, -1, id) AS doc_id", "map(id, 'x') AS extra"
    )
    write_shards(with_shards(docs_df, 3), str(tmp_path / "shards"))
    slots_by_shard = []
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots_by_shard.append(
            [
                row.slot
                for path in part_files
                for row in spark.read.parquet(str(path)).collect()
            ]
        )
    assert (
        all(slots == list(range(len(slots))) for slots in slots_by_shard)
        and sum(map(len, slots_by_shard)) == 900
    )
