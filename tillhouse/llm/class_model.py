"""Score texts with a class-based bigram model (Brown et al., Computational Linguistics 1992).

    P(word | previous word) = P(its class | previous class) * P(word | its class)

A text is tokenized into ASCII-lowercased words followed by an end token, which also serves as the
context for the first word. The end token has its own class. Frequent words are assigned classes by
exchange clustering. Rare words have too little context to cluster, so they share one class with
unknown words, but every training word keeps its exact count for the emission probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.bigrams import (
    PACKED_PAIRS_SCHEMA,
    PAIRS_PER_BUCKET,
    count_and_bucket_pairs,
    pack_pairs,
    merge_pair_counts,
)
from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.exchange import exchange_clustering
from tillhouse.llm.words import (
    Words,
    to_list_array,
    pack_texts,
    slice_batches,
    unpack_texts,
)
from tillhouse.operators.ordered import numbered
from tillhouse.operators.tuning import estimate_task_count
from tillhouse.sources.scratch import distilled, materialize, scratch_scope

# Additive smoothing for the count of every word, the unknown word and every pair of classes.
SMOOTHING = 0.1

# Limits on which words count as common. The maximum length bounds the broadcast size, and the
# minimum relative frequency bounds the rows read by the single task that selects them.
MAX_COMMON_BYTES = 64
MIN_COMMON_FREQUENCY = 2.5e-7

END_CLASS, RARE_CLASS, RESERVED_CLASSES = 0, 1, 2

_END_TOKEN_ID = 0
_TOTALS_SCHEMA = "n_tokens long, n_known long, log_counts double"

# An encoded text has one integer code per token, with a placeholder for each word outside the
# common vocabulary. Those words are listed in `rare`, and their codes are looked up by a join.
_PLACEHOLDER_CODE = -1
_ENCODED_SCHEMA = "text binary, rare array<binary>"


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    Attributes:
        vocabulary: every training `word`, as bytes, with its `count` and `word_class`.
        tokens: the number of training tokens, including end tokens.
        distinct: the number of distinct training tokens, including the end token.
        common: the end token (an empty string), followed by the most frequent words.
        counts: the occurrence count of each word in `common`.
        classes: the class of each word in `common`.
        members: the number of words in each class, including the unknown word.
        pairs: the matrix of class-to-class transition counts.
    """

    vocabulary: DataFrame
    tokens: int
    distinct: int
    common: pa.LargeBinaryArray
    counts: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    pairs: np.ndarray

    def log_factors(self) -> np.ndarray:
        """Return log10(token probability / smoothed count) by previous and current class."""
        transitions = self.pairs + SMOOTHING
        transitions /= transitions[:, self.members > 0].sum(axis=1, keepdims=True)
        class_totals = self.pairs.sum(axis=0) + SMOOTHING * np.maximum(self.members, 1)
        return np.log10(transitions / class_totals)


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    sweeps: int = 3,
    min_count: int = 20,
    common_words: int = 1 << 17,
    text_col: str = "text",
) -> ClassModel:
    """Fit a model by counting the tokens and bigrams in `docs` and clustering the frequent words.

    Null, empty or blank text counts as one end token, and rows are not deduplicated. Frequency ties
    are broken by the words' bytes. Empty input gives a model with only the end and unknown tokens.

    Args:
        sweeps: the number of exchange clustering passes over the clustered words.
        min_count: the minimum number of occurrences for a word to be clustered.
        common_words: how many of the most frequent words to broadcast. The counts and classes of
            all others are looked up by a join, so this does not affect classes or scores.
    """
    if n_classes <= RESERVED_CLASSES:
        raise ValueError(f"n_classes must be above {RESERVED_CLASSES}, got {n_classes}")
    spark = docs.sparkSession
    texts = docs.select(null_to_empty(text_col).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    word_counts = distilled(
        spark, lambda: partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_end = F.length("word") == 0
    is_clustered = ~is_end & (F.col("count") >= min_count)
    n_tokens, n_distinct, n_end_tokens, n_clustered = word_counts.select(
        F.sum("count"),
        F.count("*"),
        F.max(F.when(is_end, F.col("count"))),
        F.count_if(is_clustered),
    ).first()

    by_frequency = [F.desc("count"), "word"]
    rare_id = n_clustered + 1
    clustered = distilled(
        spark, lambda: numbered(word_counts.filter(is_clustered), "id", by_frequency)
    )
    unclustered = word_counts.filter(~is_clustered)
    top_words = (
        clustered.unionByName(unclustered.withColumn("id", F.lit(rare_id)))
        .filter(F.length("word").between(1, MAX_COMMON_BYTES))
        .filter(F.col("count") >= (n_tokens or 0) * MIN_COMMON_FREQUENCY)
        .orderBy(*by_frequency)
        .limit(common_words)
        .toArrow()
    )
    common = pa.array([b"", *top_words["word"].to_pylist()], pa.large_binary())
    counts = np.append(n_end_tokens or 0, top_words["count"].to_numpy())
    ids = np.append(_END_TOKEN_ID, top_words["id"].to_numpy())

    initial_classes = np.empty(rare_id + 1, np.min_scalar_type(-n_classes))
    initial_classes[1:-1] = RESERVED_CLASSES + np.arange(n_clustered) % (
        n_classes - RESERVED_CLASSES
    )
    initial_classes[[_END_TOKEN_ID, rare_id]] = END_CLASS, RARE_CLASS
    n_buckets = estimate_task_count(spark, n_tokens or 0, PAIRS_PER_BUCKET)
    with scratch_scope(spark):
        bigrams = distilled(
            spark,
            lambda: _count_bigrams(texts, common, ids, clustered, rare_id, n_buckets),
        )
        classes, pairs = exchange_clustering(
            bigrams, initial_classes, n_classes, RESERVED_CLASSES, sweeps
        )
    class_sizes = np.bincount(classes, minlength=n_classes)
    class_sizes[RARE_CLASS] += max(n_distinct - 1 - n_clustered, 0)

    @F.arrow_udf("int")
    def lookup_class(word_ids: pa.Array) -> pa.Array:
        return pa.array(classes[word_ids.to_numpy()], pa.int32())

    labeled = materialize(
        clustered.select("word", "count", lookup_class("id").alias("word_class"))
    )
    vocabulary = labeled.unionByName(
        unclustered.withColumn(
            "word_class", F.when(is_end, END_CLASS).otherwise(RARE_CLASS)
        )
    )
    return ClassModel(
        vocabulary,
        n_tokens or 0,
        n_distinct,
        common,
        counts,
        classes[ids],
        class_sizes,
        pairs,
    )


def score_texts(
    docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity` per row.

    Scores are log10 probabilities of the whole text: `score` uses the full model, and the baseline
    `unigram_score` uses only the smoothed word counts. `n_known` counts tokens seen in training.

    Null, empty or blank text counts as one end token. Rows with null or duplicate ids are scored
    independently. Text is never truncated, other columns are ignored, and empty input produces no
    rows.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), null_to_empty(text_col).alias("text")
    )
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        (model.common, np.append(model.counts, 0), model.classes)
    )
    totals = _join_rare_words(
        texts.mapInArrow(
            lambda batches: (
                _summarize_and_encode(batch, *lookup_bc.value)
                for batch in slice_batches(batches)
            ),
            StructType(
                [
                    *texts.drop("text").schema,
                    *StructType.fromDDL(f"{_TOTALS_SCHEMA}, {_ENCODED_SCHEMA}"),
                ]
            ),
        ),
        model.vocabulary.withColumn("code", F.nullif("word_class", F.lit(RARE_CLASS))),
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_gain"),
    )
    log_factors = model.log_factors()
    code_type = model.classes.dtype

    @F.arrow_udf("double")
    def sum_log_factors(encoded: pa.Array, joined: pa.Array) -> pa.Array:
        classes, bounds = _fill_placeholders(encoded, joined, code_type, RARE_CLASS)
        return pa.array(
            np.add.reduceat(log_factors[np.roll(classes, 1), classes], bounds[:-1])
        )

    log_counts = F.col("log_counts") + F.coalesce("rare_gain", F.lit(0.0))
    log_total = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    score = log_counts + F.col("log_rest")
    return totals.withColumn("log_rest", sum_log_factors("text", "joined")).select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        ids, distinct_words = Words.of(pc.ascii_lower(batch["text"])).numbered()
        words = pa.concat_arrays([distinct_words.cast(pa.binary()), pa.array([b""])])
        yield pa.record_batch(
            {"word": words, "count": np.append(np.bincount(ids), len(batch))}
        )


def _count_bigrams(
    texts: DataFrame,
    common: pa.Array,
    ids: np.ndarray,
    clustered: DataFrame,
    rare_id: int,
    n_buckets: int,
) -> DataFrame:
    """Count bigrams, represented as packed pairs of word ids.

    Words in `common` map to `ids`. Others use their `id` in `clustered`, defaulting to `rare_id`.
    """
    lookup_bc = texts.sparkSession.sparkContext.broadcast(
        (common, ids.astype(np.int32))
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocab, codes = lookup_bc.value
        return pa.record_batch(_encode_texts(*_tokenize(batch["text"], vocab), codes))

    def count_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, _ = _fill_placeholders(
            batch["text"], batch["joined"], np.int32, rare_id
        )
        return count_and_bucket_pairs(pack_pairs(np.roll(tokens, 1), tokens), n_buckets)

    encoded = texts.mapInArrow(
        lambda batches: map(encode_batch, slice_batches(batches)), _ENCODED_SCHEMA
    )
    joined = _join_rare_words(encoded, clustered.selectExpr("word", "int(id) AS code"))
    partial_counts = joined.mapInArrow(
        lambda batches: map(count_pairs, slice_batches(batches)), PACKED_PAIRS_SCHEMA
    )
    return merge_pair_counts(partial_counts, n_buckets)


def _summarize_and_encode(
    batch: pa.RecordBatch, common: pa.Array, counts: np.ndarray, classes: np.ndarray
) -> pa.RecordBatch:
    """Compute per-text totals, treating only common words as known, and encode tokens by class."""
    tokens, bounds, rare_words = _tokenize(batch["text"], common)
    sum_per_text = partial(np.add.reduceat, indices=bounds[:-1])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(bounds),
            "n_known": sum_per_text((counts > 0).astype(np.int64)[tokens]),
            "log_counts": sum_per_text(np.log10(counts + SMOOTHING)[tokens]),
            **_encode_texts(tokens, bounds, rare_words, classes),
        }
    )


def _encode_texts(
    tokens: np.ndarray, bounds: np.ndarray, rare_words: pa.Array, codes: np.ndarray
) -> dict[str, pa.Array]:
    """Build the encoded columns from the output of `_tokenize` and each vocabulary word's code."""
    data = np.append(codes, codes.dtype.type(_PLACEHOLDER_CODE))[tokens].tobytes()
    rare_bounds = np.searchsorted(np.flatnonzero(tokens == len(codes)), bounds)
    return {
        "text": unpack_texts(data, bounds * codes.itemsize).cast(pa.binary()),
        "rare": to_list_array(rare_words.cast(pa.binary()), rare_bounds),
    }


def _join_rare_words(
    encoded: DataFrame, words: DataFrame, *aggregates: Column
) -> DataFrame:
    """Join each text's `rare` words to `words` and compute `aggregates` over the matches.

    The `joined` column lists the matches with a non-null `code`. Each entry packs the placeholder
    index into the high 32 bits and the code into the low 32 bits.
    """
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()))
    matches = (
        encoded.select("row", F.posexplode("rare").alias("gap", "word"))
        .join(words, "word")
        .groupBy("row")
        .agg(
            F.expr("collect_list(shiftleft(bigint(gap), 32) | code) AS joined"),
            *aggregates,
        )
    )
    return encoded.join(matches, "row", "left").drop("row", "rare")


def _fill_placeholders(
    encoded: pa.Array, joined: pa.Array, code_type: np.dtype, default: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return token codes and text offsets, filling placeholders from `joined` or with `default`."""
    data, offsets = pack_texts(encoded)
    codes = np.frombuffer(data, code_type).copy()
    bounds = offsets // codes.itemsize
    placeholders = np.flatnonzero(codes == _PLACEHOLDER_CODE)
    matches = joined.flatten().to_numpy()
    lengths = pc.fill_null(joined.value_lengths(), 0).to_numpy()
    first_placeholder = np.repeat(np.searchsorted(placeholders, bounds[:-1]), lengths)
    codes[placeholders] = default
    codes[placeholders[first_placeholder + (matches >> 32)]] = matches & 0xFFFFFFFF
    return codes, bounds


def _tokenize(
    texts: pa.Array, vocab: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each token's index in `vocab`, the text offsets and the out-of-vocabulary words.

    Out-of-vocabulary tokens get the index `len(vocab)`.
    """
    words = Words.of(pc.ascii_lower(texts))
    indices = pc.index_in(words.flat, vocab)
    ids = pc.fill_null(indices, len(vocab)).to_numpy().astype(np.int64)
    bounds = words.bounds + np.arange(len(words.bounds))
    return (
        np.insert(ids, words.bounds[1:], _END_TOKEN_ID),
        bounds,
        words.flat.filter(indices.is_null()),
    )
