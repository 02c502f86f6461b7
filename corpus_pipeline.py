"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes a SparkSession, the previous stage's output, and the data directory, which also
contains `labels` and `benchmark`. All but the last preserve the input columns, regardless of their
names. Null ids and sources are treated as ordinary values, null text is treated as empty, text is
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import drop_contaminated, find_overlaps
from tillhouse.llm.jobs import NUM_SHARDS, cycling_weights, fit_log_ratios_from_labels
from tillhouse.llm.mixing import apply_mix, plan_mix
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.sharding import with_shards
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.scratch import distilled


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, very short, repetitive or dissimilar to the trusted set.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, fit_log_ratios_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Documents with no words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing an exact or edited copy of a benchmark item. Empty texts are kept."""
    return drop_contaminated(
        docs, find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the source weights. Empty texts are dropped."""
    return apply_mix(docs, plan_mix(docs, cycling_weights(), shards=NUM_SHARDS))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `shard` and `slot`. Copies of a document get consecutive slots."""
    return with_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = distilled(spark, partial(stage, spark, docs, sf_dir))
    return docs
