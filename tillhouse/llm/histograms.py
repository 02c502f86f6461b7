"""Corpus-wide histograms with a fixed number of buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import slice_batches


def compute_histogram(
    texts: DataFrame, bucket_fn: Callable[[pa.RecordBatch], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count the bucket indexes that `bucket_fn` returns for `texts`, which needs a `text` column.

    Each task pre-aggregates its input, so it shuffles at most `n_buckets` rows. The driver also
    collects at most `n_buckets` rows.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(bucket_fn(batch), minlength=n_buckets)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero, "count": counts[nonzero]})

    per_task = texts.mapInArrow(count_partition, "bucket long, count long")
    totals = per_task.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def hashes_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each unsigned hash to a bucket index."""
    return (hashes % np.uint64(n_buckets)).view(np.int64)
