"""Bigram counts in a packed format that stores many word pairs per row.

A corpus has nearly as many distinct bigrams as tokens, so with one row per bigram the row overhead
would dominate the computation. Instead, each row stores `pairs` and their `counts` for a single
`bucket` as arrays of 64-bit integers. A pair holds the first word's id in its high 32 bits and the
second word's id in its low 32 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.words import GOLDEN_RATIO_64, pack_texts, unpack_texts

PACKED_PAIRS_SCHEMA = "bucket int, pairs binary, counts binary"

# Target bucket size. Each task holds one whole bucket in memory.
PAIRS_PER_BUCKET = 2_000_000

# Keep rows small, because Spark reads thousands of rows per batch regardless of their size.
_PAIRS_PER_ROW = 256


def pack_pairs(first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
    """Pack each pair of word ids into a 64-bit integer."""
    return first_ids.astype(np.int64, copy=False) << 32 | second_ids


def unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second word ids of each packed pair."""
    return pairs >> 32, pairs & 0xFFFFFFFF


def count_and_bucket_pairs(pairs: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Count pairs and bucket them by a hash of the whole pair to avoid skew from frequent words."""
    pairs, counts = np.unique(pairs, return_counts=True)
    hashes = (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(32)).astype(
        np.uint32
    )
    return to_packed_rows(hashes % n_buckets, pairs, counts)


def to_packed_rows(
    buckets: np.ndarray, pairs: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Group pairs and their counts by bucket and pack them into rows."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int32)
    is_row_start = np.diff(buckets, prepend=-1) != 0
    is_row_start[::_PAIRS_PER_ROW] = True
    bounds = np.append(np.flatnonzero(is_row_start), len(order))
    packed_columns = {
        name: unpack_texts(values[order].tobytes(), bounds * values.itemsize).cast(
            pa.binary()
        )
        for name, values in (("pairs", pairs), ("counts", counts))
    }
    return pa.record_batch({"bucket": buckets[is_row_start], **packed_columns})


def from_rows(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack rows into flat arrays of pairs and counts."""
    pairs, counts = (
        np.frombuffer(pack_texts(rows[name])[0], np.int64)
        for name in ("pairs", "counts")
    )
    return pairs, counts


def merge_pair_counts(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition by bucket and sum the counts per pair, sorting the pairs within each bucket."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        pairs, counts = sum_by_key(*from_rows(pa.concat_batches(bucket.to_batches())))
        buckets = np.full(len(pairs), bucket["bucket"][0].as_py(), np.int32)
        return pa.table(to_packed_rows(buckets, pairs, counts))

    grouped = rows.repartitionById(n_buckets, "bucket").groupBy("bucket")
    return grouped.applyInArrow(aggregate_bucket, PACKED_PAIRS_SCHEMA)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each. Keys must be non-negative."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)
