"""Filter documents by similarity to a trusted set, using a likelihood ratio over hashed n-grams.

Unigrams (words and punctuation runs) and their bigrams are hashed into buckets. One multinomial
over the buckets is estimated from trusted documents and one from the whole raw corpus (Xie et al.,
"Data selection for language models via importance resampling", NeurIPS 2023). A document's score is
its mean log ratio per n-gram: near zero or positive for ordinary text, and strongly negative for
text whose n-grams occur in the raw corpus but not in trusted documents. Selection uses a fixed
threshold instead of random sampling.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.histograms import hashes_to_buckets, compute_histogram
from tillhouse.llm.text_statistics import STATISTIC_COLUMNS, compute_statistics
from tillhouse.llm.words import (
    ISOLATE_PUNCTUATION,
    Words,
    hash_ngrams,
    offsets_to_parent_indices,
    map_texts,
)

# Prior strength, in n-grams per bucket, for smoothing the trusted multinomial towards the raw one.
# This keeps log ratios near zero when there is little trusted text.
PRIOR_PER_BUCKET = 1.0


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = 1 << 14,
    max_trusted: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> np.ndarray:
    """Estimate ln(trusted probability / raw probability) for each bucket in one pass over `docs`.

    Raw counts cover every row, including duplicates. If there is no trusted text, all log ratios
    are zero.

    Args:
        trusted_ids: a single-column DataFrame of ids. Null, duplicate and unknown ids are ignored.
        max_trusted: the maximum number of trusted ids to broadcast. If there are more, those with
            the lowest hashes are used.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), null_to_empty(text_col).alias("text")
    )
    matched_ids = (
        trusted_ids.toDF("doc_id").distinct().join(texts, "doc_id", "left_semi")
    )
    # Pre-filter by hash, because the limit sends every partition's top rows to a single task.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidate_ids = matched_ids.filter(
        sample_key <= 2 * max_trusted / max(matched_ids.count(), 1)
    )
    sampled_ids = candidate_ids.orderBy(sample_key, "doc_id").limit(max_trusted)
    labelled = texts.join(
        F.broadcast(sampled_ids.withColumn("trusted", F.lit(1))), "doc_id", "left"
    )

    def bucket_by_label(batch: pa.RecordBatch) -> np.ndarray:
        text_idx, bucket = _extract_features(batch["text"], buckets)
        return batch["trusted"].to_numpy()[text_idx] * buckets + bucket

    labelled = labelled.select("text", F.coalesce("trusted", F.lit(0)).alias("trusted"))
    other_counts, trusted_counts = compute_histogram(
        labelled, bucket_by_label, 2 * buckets
    ).reshape(2, buckets)
    raw_probs = (other_counts + trusted_counts + 1) / (
        other_counts.sum() + trusted_counts.sum() + buckets
    )
    prior = PRIOR_PER_BUCKET * buckets
    return np.log((trusted_counts / raw_probs + prior) / (trusted_counts.sum() + prior))


def with_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.3,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    text_col: str = "text",
) -> DataFrame:
    """Add the `text_statistics` columns, `log_ratio`, `base_failed` and `kept`, without a shuffle.

    `base_failed` flags texts with fewer than `min_words` words, or with more than
    `max_repeat_percent` percent of their words in repeated windows. Any other text is `kept` if its
    `log_ratio` is at least `min_log_ratio`.

    Null, empty and blank texts get zero for every metric, so they fail the word count check. The
    result depends only on the full text, so duplicate rows get the same result. Other columns are
    preserved unless a new column has the same name, and empty input produces no rows.
    """
    return docs.withColumns(
        _build_quality_columns(
            docs, log_ratios, min_log_ratio, min_words, max_repeat_percent, text_col
        )
    )


def drop_low_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.3,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `with_quality` marks as `kept`, with the input columns unchanged."""
    quality_cols = _build_quality_columns(
        docs, log_ratios, min_log_ratio, min_words, max_repeat_percent, text_col
    )
    return docs.filter(quality_cols["kept"])


def _build_quality_columns(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float,
    min_words: int,
    max_repeat_percent: int,
    text_col: str,
) -> dict:
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        text_idx, bucket = _extract_features(texts, len(broadcast_ratios.value))
        total = np.bincount(text_idx, broadcast_ratios.value[bucket], len(texts))
        mean = total / np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)
        return pa.record_batch(
            {**compute_statistics(texts), "log_ratio": mean}
        ).to_struct_array()

    fields = "".join(f"{name}: long, " for name in STATISTIC_COLUMNS)
    metrics = map_texts(
        compute_metrics, f"struct<{fields}log_ratio: double>", null_to_empty(text_col)
    )
    base_failed = (metrics.n_words < min_words) | (
        100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
    )
    return {
        **{name: metrics[name] for name in (*STATISTIC_COLUMNS, "log_ratio")},
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics.log_ratio >= min_log_ratio),
    }


def _extract_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    words = Words.of(texts, ISOLATE_PUNCTUATION)
    unigrams = words.hashes()
    text_idx = offsets_to_parent_indices(words.bounds)
    starts, bigrams = hash_ngrams(unigrams, words.bounds, 2)
    return np.append(text_idx, text_idx[starts]), hashes_to_buckets(
        np.append(unigrams, bigrams), buckets
    )
