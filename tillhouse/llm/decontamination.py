"""Detect exact and edited copies of test items in training documents by seed-and-extend alignment.

Word comparison ignores case and ASCII punctuation. Each item's rare n-grams are used as seeds.
A Bloom filter of the seeds selects candidate passages, which are joined to the items by seed, and
Smith-Waterman alignment scores the words around each hit. The corpus is read twice and never
shuffled. Long texts are split into overlapping passages, so a document containing a whole test set
is spread across many tasks, and each item is aligned only with the words near its own seeds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.alignment import MATCH, smith_waterman
from tillhouse.llm.corpus import join_by_key, row_key, null_to_empty
from tillhouse.llm.histograms import hashes_to_buckets, compute_histogram
from tillhouse.llm.words import (
    DROP_PUNCTUATION,
    Words,
    to_list_array,
    hash_ngrams,
    offsets_to_parent_indices,
    slice_batches,
)
from tillhouse.operators.joins import isolate_skew_join
from tillhouse.sources.scratch import materialize

# An n-gram is rare if its probability under the corpus unigram frequencies is below this threshold.
RARE_SEED_THRESHOLD = 1e-7

# An n-gram shared by more than this many items may be template boilerplate.
TEMPLATE_THRESHOLD = 16

FREQUENCY_BUCKETS = 1 << 16

# Hits are grouped into passages by windows of this many words, or more if items are long.
PASSAGE_WORDS = 512

# The Bloom filter has at least one 64-bit word per seed, up to this cap (32 MB). Beyond that, more
# seeds only raise the false positive rate.
MAX_FILTER_WORDS = 1 << 22

# Shifts that extract the three Bloom filter bit positions from an n-gram's hash.
_PROBE_SHIFTS = (46, 52, 58)

_ROW_KEY_SCHEMA = "row_key struct<id: long, content: long>"


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    seed_words: int = 3,
    min_similarity: float = 0.5,
    min_words: int = 6,
    sufficient_words: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per distinct document (`row_key`) and matching test item (`item_id`).

    Each row has the best alignment's `score`, its `similarity` (the fraction of an exact copy's
    score), and its `start_word` and `end_word` in the document. A match must reach both
    `min_similarity` and the score of `min_words` matching words, or else the score of
    `sufficient_words` matching words or of the whole item.

    An item's seeds are its rare n-grams and always include the rarer half of its n-grams, so an
    item that is very frequent in the corpus is still detected. Items with null text or fewer than
    `seed_words` words never match.

    Seeds common to many items are treated as shared, unless they make up most of an item's seeds.
    Each shared seed is aligned against one representative item: the shortest, with ties broken by
    the lowest id. Such a match produces an additional row flagged `shared`. It indicates a template
    or a passage quoted by many items, which does not count as contamination on its own.

    Args:
        items: the test set, with `item_id` and `text`. Duplicate rows count once.
    """
    texts = docs.select(
        row_key(id_col, text_col).alias("row_key"),
        F.make_valid_utf8(null_to_empty(text_col)).alias("text"),
    )
    items = materialize(
        _with_seeds(items, _compute_word_frequencies(texts), seed_words)
    )
    seeds = materialize(_select_alignment_seeds(items))
    max_item_length = items.agg(F.max(F.size("item_words"))).first()[0] or 0
    passages = materialize(
        _find_candidate_passages(
            texts, _build_bloom_filter(seeds), seed_words, 2 * max_item_length
        )
    )

    passage_keys = ["row_key", "passage_no"]
    hits = passages.select(*passage_keys, F.inline(F.arrays_zip("gram", "at"))).join(
        seeds, "gram"
    )
    diagonals = F.sort_array(F.collect_set(F.col("at") - F.col("item_at"))).alias(
        "diagonals"
    )
    schema = f"{_ROW_KEY_SCHEMA}, item long, shared boolean, score long, start_word long, end_word long"
    aligned = (
        hits.groupBy(*passage_keys, "item", "shared")
        .agg(diagonals)
        .join(passages.drop("gram", "at"), passage_keys)
        .join(items.select("item", "item_words"), "item")
        .mapInArrow(_align_passages, schema)
    )
    item_length = F.col("length")
    min_similar_words = F.greatest(min_similarity * item_length, F.lit(min_words))
    required_words = F.least(min_similar_words, F.lit(sufficient_words), item_length)
    match_cols = ["score", "similarity", "start_word", "end_word"]
    return (
        aligned.join(
            items.select("item", "item_id", F.size("item_words").alias("length")),
            "item",
        )
        .filter(F.col("score") >= MATCH * required_words)
        .withColumn("similarity", F.col("score") / (MATCH * item_length))
        .groupBy("row_key", "item", "item_id", "shared")
        .agg(F.min(F.struct(-F.col("score"), *match_cols)).alias("best"))
        .select(
            "row_key", "item_id", *[f"best.{name}" for name in match_cols], "shared"
        )
    )


def contamination_report(
    docs: DataFrame, overlaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, `n_items` and best match in `overlaps`.

    Score ties are broken by the lowest item id. Clean rows, including those with null or empty
    text, have a score and similarity of 0 and a null item id. Rows with null or duplicate ids are
    evaluated independently. Text is never truncated, other columns are ignored, and empty input
    produces no rows.

    The best match on text shared by many items is reported separately as `shared_item_id`,
    `shared_score`, `shared_start_word` and `shared_end_word`. Without one, `shared_score` is 0.
    """
    match_cols = ["item_id", "score", "similarity", "start_word", "end_word"]
    shared = F.col("shared")
    sort_key = F.struct(-F.col("score"), *match_cols)
    best_matches = overlaps.groupBy("row_key").agg(
        F.count_if(~shared).alias("n_items"),
        F.min(F.when(~shared, sort_key)).alias("best"),
        F.min(F.when(shared, sort_key)).alias("shared"),
    )
    best_cols = [f"best.{name}" for name in match_cols]
    shared_cols = [
        shared[name].alias(f"shared_{name}")
        for name in match_cols
        if name != "similarity"
    ]
    doc_keys = docs.select(
        F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row_key")
    )
    return (
        doc_keys.join(best_matches, "row_key", "left")
        .withColumn("contaminated", F.col("best").isNotNull())
        .select("doc_id", "contaminated", "n_items", *best_cols, *shared_cols)
        .fillna(0, ["n_items", "score", "similarity", "shared_score"])
    )


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop documents that have a non-`shared` match in `overlaps`, preserving all columns."""
    key = row_key(docs[id_col], docs[text_col])
    contaminated_keys = overlaps.filter("NOT shared").select("row_key").distinct()
    return join_by_key(docs, key, contaminated_keys, "left_anti")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.utf8_lower(texts), DROP_PUNCTUATION)
    return words.hashes(), words.bounds


def _compute_word_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the smoothed relative frequency of corpus words in each hash bucket."""
    counts = compute_histogram(
        texts.select("text"),
        lambda batch: hashes_to_buckets(
            _hash_words(batch["text"])[0], FREQUENCY_BUCKETS
        ),
        FREQUENCY_BUCKETS,
    )
    return (counts + 1) / (counts.sum() + FREQUENCY_BUCKETS)


def _with_seeds(items: DataFrame, freqs: np.ndarray, n: int) -> DataFrame:
    """Give each distinct item a surrogate key `item`, its `item_words` and `seeds` by position."""

    @F.arrow_udf("struct<item_words: array<long>, seeds: array<long>>")
    def extract_seeds(texts: pa.Array) -> pa.Array:
        hashes, bounds = _hash_words(texts)
        starts, ngrams = hash_ngrams(hashes, bounds, n)
        probs = freqs[hashes_to_buckets(hashes, len(freqs))][
            starts + np.arange(n)[:, None]
        ].prod(axis=0)
        ngram_bounds = np.searchsorted(starts, bounds)
        item_idx = offsets_to_parent_indices(ngram_bounds)
        median_idx = (ngram_bounds[item_idx] + ngram_bounds[item_idx + 1]) // 2
        is_common = probs > np.maximum(
            probs[np.lexsort([probs, item_idx])][median_idx], RARE_SEED_THRESHOLD
        )
        seeds = pa.array(ngrams.view(np.int64), mask=is_common)
        fields = [
            to_list_array(hashes.view(np.int64), bounds),
            to_list_array(seeds, ngram_bounds),
        ]
        return pa.StructArray.from_arrays(fields, ["item_words", "seeds"])

    distinct_items = items.select("item_id", "text").distinct()
    seeded = distinct_items.withColumn(
        "text", extract_seeds(F.make_valid_utf8(null_to_empty("text")))
    )
    return seeded.select(
        F.monotonically_increasing_id().alias("item"), "item_id", "text.*"
    )


def _select_alignment_seeds(items: DataFrame) -> DataFrame:
    """Return a row per `item` and seed `gram`, with its offset `item_at` and a `shared` flag.

    A shared seed is kept for only one item, since otherwise every text containing a template would
    join to all items that use it. The shortest item is chosen because it has the lowest match
    threshold.
    """
    precedence = F.struct(
        F.size("item_words"), "item_id", F.xxhash64("item_words"), "item"
    )
    seeds = items.select(
        "item",
        precedence.alias("precedence"),
        F.posexplode("seeds").alias("item_at", "gram"),
    ).dropna()
    items_per_seed = seeds.groupBy("gram").agg(
        F.count_distinct("item").alias("sharers")
    )
    flagged_seeds = materialize(
        seeds.join(isolate_skew_join(items_per_seed), "gram")
        .withColumn("usual", F.median("sharers").over(Window.partitionBy("item")))
        .withColumn(
            "shared", F.col("sharers") > F.greatest("usual", F.lit(TEMPLATE_THRESHOLD))
        )
    )
    shared_seeds = flagged_seeds.filter("shared")
    representatives = shared_seeds.groupBy("gram").agg(
        F.min_by("item", "precedence").alias("item")
    )
    return (
        flagged_seeds.filter("NOT shared")
        .unionByName(shared_seeds.join(representatives, ["gram", "item"], "left_semi"))
        .select("item", "item_at", "gram", "shared")
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    size = min(1 << seeds.count().bit_length() + 2, MAX_FILTER_WORDS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(gram, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    words = seeds.groupBy(F.expr(f"gram & {size - 1} AS place")).agg(
        F.expr(f"bit_or({mask})")
    )
    indices, values = (column.to_numpy() for column in words.toArrow().columns)
    bloom = np.zeros(size, np.int64)
    bloom[indices] = values
    return bloom.view(np.uint64)


def _might_contain(bloom: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    words = bloom[(ngrams & np.uint64(len(bloom) - 1)).view(np.int64)]
    all_bits_set = np.uint64(1)
    for shift in _PROBE_SHIFTS:
        all_bits_set = all_bits_set & words >> (
            ngrams >> np.uint64(shift) & np.uint64(63)
        )
    return all_bits_set != 0


def _find_candidate_passages(
    texts: DataFrame, bloom: np.ndarray, n: int, margin: int
) -> DataFrame:
    """Return passages whose `words` span their Bloom filter hits plus `margin` words on each side.

    `at` holds the offset of each candidate `gram` within `words`, and `first_word` is the offset of
    the passage within the text.
    """
    bloom_bc = texts.sparkSession.sparkContext.broadcast(bloom)
    stride = max(PASSAGE_WORDS, 2 * margin)

    def extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, bounds = _hash_words(batch["text"])
        starts, ngrams = hash_ngrams(hashes, bounds, n)
        is_hit = _might_contain(bloom_bc.value, ngrams)
        starts, ngrams = starts[is_hit], ngrams[is_hit]
        text_idx = offsets_to_parent_indices(np.searchsorted(starts, bounds))
        passage_no = (starts - bounds[text_idx]) // stride
        first_hits = np.flatnonzero(
            np.diff(text_idx, prepend=-1) | np.diff(passage_no, prepend=-1)
        )
        text_idx = text_idx[first_hits]
        hit_bounds = np.append(first_hits, len(starts))
        span_starts = np.maximum(starts[hit_bounds[:-1]] - margin, bounds[text_idx])
        span_ends = np.minimum(
            starts[hit_bounds[1:] - 1] + margin, bounds[text_idx + 1]
        )
        words = [
            hashes[start:end].view(np.int64)
            for start, end in zip(span_starts, span_ends)
        ]
        return pa.record_batch(
            {
                "row_key": batch["row_key"].take(text_idx),
                "passage_no": passage_no[first_hits],
                "first_word": span_starts - bounds[text_idx],
                "words": pa.array(words, pa.list_(pa.int64())),
                "gram": to_list_array(ngrams.view(np.int64), hit_bounds),
                "at": to_list_array(
                    starts - span_starts[offsets_to_parent_indices(hit_bounds)],
                    hit_bounds,
                ),
            }
        )

    array_fields = "words array<long>, gram array<long>, at array<long>"
    schema = f"{_ROW_KEY_SCHEMA}, passage_no long, first_word long, {array_fields}"
    passages = texts.mapInArrow(
        lambda batches: map(extract_passages, slice_batches(batches)), schema
    )
    return passages.dropDuplicates(["row_key", "passage_no"])


def _align_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each item with the passage regions around its seed hits and keep the best alignment."""
    for batch in batches:
        best = np.zeros((3, len(batch)), np.int64)
        candidates = zip(batch["item_words"], batch["words"], batch["diagonals"])
        for row, arrays in enumerate(candidates):
            item, passage, diagonals = (array.values.to_numpy() for array in arrays)
            for band in np.split(
                diagonals, np.flatnonzero(np.diff(diagonals) > 3 * len(item)) + 1
            ):
                offset = max(band[0] - len(item), 0)
                score, start, end = smith_waterman(
                    item, passage[offset : band[-1] + 2 * len(item)]
                )
                if score > best[0, row]:
                    best[:, row] = score, offset + start, offset + end
        best[1:] += batch["first_word"].to_numpy()
        yield pa.record_batch(
            [batch["row_key"], batch["item"], batch["shared"], *best],
            ["row_key", "item", "shared", "score", "start_word", "end_word"],
        )
