"""Jobs that run each operator on a data directory with production parameters.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text). Each job returns one row of metrics per document.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import secret_scan, warc
from tillhouse.llm.arc import arc_to_warc
from tillhouse.llm.class_model import fit_class_model, score_texts
from tillhouse.llm.corpus import read_table, null_to_empty
from tillhouse.llm.decontamination import contamination_report, find_overlaps
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.quality import fit_log_ratios, with_quality
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.sharding import shard_for_key, with_shards
from tillhouse.llm.simhash import near_duplicates
from tillhouse.llm.text_statistics import STATISTIC_COLUMNS
from tillhouse.llm.token_counts import with_token_counts

__all__ = [
    "benchmark_overlaps",
    "class_model_scores",
    "convert_archives",
    "near_duplicate_groups",
    "quality_verdicts",
    "repeated_passages",
    "secret_findings",
    "shard_manifest",
    "source_mix",
    "token_counts",
]

NUM_SHARDS = 16
TOKENIZER_FILE = "piece_bpe_32k.model"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 4.
    """
    components = near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, log likelihood ratio and quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_quality(
        docs, fit_log_ratios_from_labels(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", *STATISTIC_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte substrings and hash the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a class model trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = fit_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mix with `cycling_weights`."""
    mix = plan_mix(
        read_table(spark, data_dir, "documents"), cycling_weights(), shards=NUM_SHARDS
    )
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the item, location and similarity."""
    docs = read_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard, slot and size in bytes, including a separator.

    `grown_shard` is the shard the document would be assigned to if one more shard were added.
    """
    text = null_to_empty("text")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return with_shards(entries, shards).withColumn(
        "grown_shard", shard_for_key("doc_id", shards + 1)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, treating it as a repository owned by its source.

    Spans are formatted as `kind:start:end`. `base_sha256` hashes only the spans marked `certain`.
    """

    def filter_findings(field: str, value: object) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    docs = read_table(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(
        docs, owner_col="source", repository_col="doc_id"
    )
    return secret_scan.secret_report(docs, findings).select(
        "doc_id",
        *[
            count_findings("kind", rule.name)
            for rule in secret_scan.SECRET_RULES
            if rule.certain
        ],
        F.sha2(format_spans(filter_findings("certain", True)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        count_findings("verdict", secret_scan.LIVE),
        count_findings("verdict", secret_scan.EXAMPLE),
        format_spans(filter_findings("verdict", secret_scan.LIVE)).alias("live_spans"),
    )


def convert_archives(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Convert ARC files to WARC files in a new directory and read back the record metadata.

    Later captures of a payload are written as revisit records that refer to the earliest capture.
    """
    records = arc_to_warc(warc.read_archive_files(spark, data_dir))
    earliest_first = -F.regexp_replace("date", r"\D", "").cast("long")
    warc.write_warc(warc.with_revisits(records, earliest_first), out_dir)
    return warc.read_warc(warc.read_archive_files(spark, out_dir)).drop(
        "http_head", "payload"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than `limit` tokens.

    Args:
        tokenizer_dir: the directory containing the tokenizer model. Defaults to the
            `TOKENIZER_DIR` environment variable.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return with_token_counts(
        read_table(spark, data_dir, "documents"), model_path
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def fit_log_ratios_from_labels(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the quality model, trusting documents labelled high quality and not labelled toxic."""
    trusted = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    return fit_log_ratios(docs, trusted.select("doc_id"))


def cycling_weights() -> Column:
    """Return weights that cycle through 1, 2, 3 over the sources in name order."""
    return F.col("source_no") % 3 + 1
