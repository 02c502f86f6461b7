"""Mix sources to target weights by apportioning fixed-size word blocks to shards.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and the stream
is split into blocks. Sainte-Laguë apportionment gives each source an integer block quota per shard,
which is filled with the source's next consecutive blocks. All steps are DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.apportionment import sainte_lague
from tillhouse.llm.corpus import join_by_key, row_key, unique_column_name, null_to_empty
from tillhouse.llm.words import WORD_PATTERN
from tillhouse.operators.ordered import numbered, total, with_running_aggregates
from tillhouse.sources.scratch import materialize

# Bin size, in blocks, for the range join of documents to quotas. Binning avoids the skew of having
# an entire source or shard under one join key.
_BLOCKS_PER_STRETCH = 256


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    Attributes:
        sources: each `source` with its `source_no`, and its `source_size` and `target` in words.
        quotas: the block `quota` for each `source_no` and `shard`.
        pieces: the segments to read for each `shard`: `words` words of `doc_id` starting at
            `first_word`, in the given `epoch` of its source.
        documents: each row's `doc_id`, `row_key`, `source`, `size`, `source_size` and `target`, and
            the number of words sampled from it across all epochs (`taken`).
    """

    sources: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    documents: DataFrame


def plan_mix(
    docs: DataFrame,
    weight: Column,
    size_ratio: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 128,
    shards: int = 16,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan which words to sample for a mix of `size_ratio` times the corpus word count.

    The word budget is split across sources by weight. Each target is capped at `max_epochs` times
    the source's size, and the excess is redistributed to the other sources. Documents are sampled
    in full, except for the one in each source that is truncated by the end of the last block.

    Null is treated as a regular source. Null, empty and blank texts have size 0 and are never
    sampled. Duplicate rows count as separate documents. The plan is deterministic for the same rows
    and seed. There is no text length limit, other columns are ignored, and empty input produces no
    rows.

    Args:
        weight: an expression over `source`, `source_size` and `source_no`, the zero-based source
            index in code point order with nulls last. Null and negative weights count as zero.
    """
    doc_sizes = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            row_key(id_col, text_col, source_col).alias("row_key"),
            F.col(source_col).alias("source"),
            F.regexp_count(null_to_empty(text_col), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = materialize(_with_targets(doc_sizes, weight, size_ratio, max_epochs))
    n_blocks = round((sources.agg(F.sum("target")).first()[0] or 0) / block_words)
    parties = sources.selectExpr("source_no AS party", "target AS votes")
    quotas = sainte_lague(parties, n_blocks, shards).withColumnRenamed(
        "party", "source_no"
    )

    source_lookup = sources.withColumnRenamed("source", "its_source")
    doc_offsets = with_running_aggregates(
        doc_sizes.join(source_lookup, F.col("source").eqNullSafe(F.col("its_source"))),
        ["source_no"],
        [F.xxhash64(F.lit(seed), "row_key"), "row_key"],
        end=total(F.col("size")),
    )
    segments = _compute_shard_segments(doc_offsets, quotas, block_words, max_epochs)
    join_keys = ["source_no", "end", "size"]
    sampled_words = segments.groupBy(*join_keys).agg(F.sum("words").alias("taken"))
    documents = doc_offsets.join(sampled_words, join_keys, "left").fillna({"taken": 0})
    return MixPlan(
        sources,
        quotas.drop("earlier"),
        segments.select("shard", "doc_id", "source", "epoch", "first_word", "words"),
        documents.select(
            "doc_id", "row_key", "source", "size", "source_size", "target", "taken"
        ),
    )


def apply_mix(
    docs: DataFrame,
    mix: MixPlan,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Repeat each row of `docs` as many times as `mix` samples it, preserving all columns.

    Texts are never truncated: a partial copy is included if it covers at least half the document.
    Documents with no words are dropped. Duplicate rows get the same number of copies.
    """
    copies_col = unique_column_name(docs, "copies")
    copy_counts = (
        mix.documents.filter("size > 0")
        .groupBy("row_key")
        .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias(copies_col))
    )
    join_key = row_key(docs[id_col], docs[text_col], docs[source_col])
    return (
        join_by_key(docs, join_key, copy_counts.filter(F.col(copies_col) > 0), "inner")
        .withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .drop(copies_col)
    )


def _with_targets(
    doc_sizes: DataFrame, weight: Column, size_ratio: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by weighted max-min fair allocation (water-filling).

    Sources reach their caps in order of capacity / weight. For each source, assuming that only the
    preceding ones are capped gives a lower bound on the words allocated per unit of weight. The
    bound is tight for one source, so the maximum is the true value.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (
        numbered(source_sizes, "source_no", [F.asc_nulls_last("source")])
        .withColumn("source_no", F.col("source_no") - 1)
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("room", F.col("source_size") * max_epochs)
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = with_running_aggregates(
        sources.filter("weight > 0"),
        [],
        [F.col("room") / F.col("weight"), "source_no"],
        rooms=total(F.col("room")),
        weights=total(F.col("weight")),
    )
    remaining_words = size_ratio * (total_words or 0) - (F.col("rooms") - F.col("room"))
    remaining_weight = F.greatest(
        (total_weight or 0) - (F.col("weights") - F.col("weight")), "weight"
    )
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(F.col("room").cast("double"), F.col("weight") * words_per_weight)
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def _compute_shard_segments(
    doc_offsets: DataFrame, quotas: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Intersect each document's word range in each epoch with the ranges allocated to shards."""

    def bin_index(offset_expr: str) -> Column:
        return F.expr(f"({offset_expr}) div {block_words * _BLOCKS_PER_STRETCH}")

    def explode_bins(df: DataFrame, start_col: str, stop_col: str) -> DataFrame:
        bins = F.sequence(bin_index(start_col), bin_index(f"{stop_col} - 1"))
        return df.withColumn("stretch", F.explode(bins))

    doc_ranges = (
        doc_offsets.filter("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("stop", F.col("epoch") * F.col("source_size") + F.col("end"))
        .withColumn("start", F.col("stop") - F.col("size"))
    )
    shard_ranges = quotas.filter("quota > 0").select(
        "source_no",
        "shard",
        (F.col("earlier") * block_words).alias("opens"),
        ((F.col("earlier") + F.col("quota")) * block_words).alias("closes"),
    )
    return (
        explode_bins(doc_ranges, "start", "stop")
        .join(explode_bins(shard_ranges, "opens", "closes"), ["source_no", "stretch"])
        .withColumn("begins", F.greatest("start", "opens"))
        .withColumn("first_word", F.col("begins") - F.col("start"))
        .withColumn("words", F.least("stop", "closes") - F.col("begins"))
        .filter((F.col("words") > 0) & (F.col("stretch") == bin_index("begins")))
    )
