"""Cluster near-duplicates using SimHash (Charikar, STOC 2002) and vantage-point tree search."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import join_by_key, row_key, null_to_empty
from tillhouse.llm.vantage_trees import find_hamming_edges
from tillhouse.llm.words import (
    Words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_texts,
    map_texts,
)
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import isolate_skew_join
from tillhouse.sources.scratch import materialize

SHINGLE_SEED = 42


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint as the strict bitwise majority of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with A-Z lowercased; every occurrence counts. A text with
    too few words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        partial(_compute_fingerprints, width=shingle_words), "long", null_to_empty(text)
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `fingerprint`, `group` and `component_id`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Rows in a connected
    component share a `group` (one of their fingerprints) and a `component_id` (their smallest ID).
    Fingerprints are deduplicated before the search.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Identical rows
    count as duplicates. `component_id` is null only if every ID in the component is null. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    hashed_docs = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            row_key(id_col, text_col).alias("row_key"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(find_hamming_edges(fingerprints, max_distance))
    grouped = materialize(
        fingerprints.join(
            components.toDF("fingerprint", "group"), "fingerprint", "left"
        ).withColumn("group", F.coalesce("group", "fingerprint"))
    )
    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = grouped.join(isolate_skew_join(component_ids), "group")
    return hashed_docs.join(labeled, "fingerprint").select(
        *hashed_docs.columns, "group", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, preserving all columns.

    The row with the smallest ID is kept. If several rows have that ID, or all IDs are null, the
    text hash breaks the tie. Among rows with identical ID and text, an arbitrary one is kept.
    """
    components = near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("is_first")
    key_counts = materialize(components.groupBy("row_key", "group", is_first).count())
    canonical_keys = materialize(
        key_counts.filter("is_first")
        .groupBy("group")
        .agg(F.min(F.struct("row_key", "count")).alias("stays"))
        .select("stays.*")
    )
    join_key = row_key(docs[id_col], docs[text_col])
    duplicate_keys = key_counts.join(
        canonical_keys.filter("count = 1"), "row_key", "left_anti"
    )
    unique_docs = join_by_key(
        docs, join_key, duplicate_keys.select("row_key"), "left_anti"
    )
    keys_to_dedupe = canonical_keys.filter("count > 1").select("row_key")
    if keys_to_dedupe.isEmpty():
        return unique_docs
    deduped_docs = join_by_key(
        docs, join_key, keys_to_dedupe, "left_semi"
    ).dropDuplicates([id_col, text_col])
    return unique_docs.union(deduped_docs)


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    data, offsets = pack_texts(pc.binary_join_element_wise(words.flat, empty, space))

    n_shingles = np.maximum(words.counts() - width + 1, words.counts() > 0)
    bounds = lengths_to_offsets(n_shingles)
    text_idx = offsets_to_parent_indices(bounds)
    start_word = np.arange(len(text_idx)) + (words.bounds - bounds)[text_idx]
    end_word = np.minimum(start_word + width, words.bounds[text_idx + 1])
    spans = zip(offsets[start_word].tolist(), (offsets[end_word] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(data[start:end], SHINGLE_SEED) for start, end in spans], np.uint64
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    byte_to_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    for byte_idx, byte in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        byte_counts = np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256)
        bit_counts[:, 8 * byte_idx : 8 * byte_idx + 8] = (
            byte_counts.reshape(-1, 256) @ byte_to_bits
        )
    return pa.array(np.packbits(2 * bit_counts > n_shingles[:, None]).view(np.int64))
