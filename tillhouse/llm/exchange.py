"""Assign words to classes with distributed exchange clustering (Kneser and Ney, Eurospeech 1993).

Each word moves to the class that most increases the likelihood of a class bigram model. As in
Uszkoreit and Brants (ACL 2008), each round evaluates a subset of the words against fixed class
counts, then recomputes the counts. Only class assignments and the class bigram count matrix are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bigrams import (
    PACKED_PAIRS_SCHEMA,
    PAIRS_PER_BUCKET,
    from_rows,
    pack_pairs,
    unpack_pairs,
    merge_pair_counts,
    sum_by_key,
    to_packed_rows,
)
from tillhouse.llm.words import pack_texts, unpack_texts
from tillhouse.operators.tuning import estimate_task_count
from tillhouse.sources.scratch import distilled

# Simultaneous moves can cancel each other's gains, so each sweep is split into this many rounds.
ROUNDS_PER_SWEEP = 3

# A word's neighbours are bucketed by id range, with this many ids per range.
STRETCH_IDS = 1 << 19

_CELL_COUNT_DTYPE = np.dtype([("cell", np.int32), ("count", np.int64)])
_MIN_GAIN = 1e-6
_WORD_BATCH_SIZE = 64


def exchange_clustering(
    bigrams: DataFrame,
    classes: np.ndarray,
    n_classes: int,
    n_reserved: int,
    sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster words and return their class assignments and the class bigram count matrix.

    The likelihood never decreases, and the result is independent of the input partitioning.

    Args:
        bigrams: distinct pairs of indexes into `classes` with their counts, in
            `PACKED_PAIRS_SCHEMA`. Every word must occur equally often in both positions. This
            DataFrame is scanned many times.
        classes: the initial class of each word.
        n_reserved: the number of leading classes that no word may move into or out of.
        sweeps: the maximum number of passes over the vocabulary.
    """
    contexts = distilled(bigrams.sparkSession, lambda: _build_contexts(bigrams))
    pair_counts = _count_class_pairs(bigrams, classes, n_classes)
    idle_rounds = 0
    for round_idx in range(sweeps * ROUNDS_PER_SWEEP):
        candidates = contexts.filter(
            F.col("turn") == round_idx % ROUNDS_PER_SWEEP
        ).drop("turn")
        moves = _find_best_moves(candidates, classes, pair_counts, n_reserved)
        idle_rounds = 0 if len(moves) else idle_rounds + 1
        if idle_rounds == ROUNDS_PER_SWEEP:
            break
        while len(moves):
            new_classes = classes.copy()
            new_classes[moves["word"].to_numpy()] = moves["target"].to_numpy()
            new_pair_counts = _count_class_pairs(bigrams, new_classes, n_classes)
            if log_likelihood(new_pair_counts) > log_likelihood(pair_counts):
                classes = new_classes
                pair_counts = new_pair_counts
                break
            moves = moves[: len(moves) // 2]
    return classes, pair_counts


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Compute the class-dependent part of the training text's log likelihood."""
    return _n_log_n(pair_counts).sum() - 2 * _n_log_n(pair_counts.sum(axis=1)).sum()


def _build_contexts(bigrams: DataFrame) -> DataFrame:
    """Build packed (word, neighbour) pairs tagged with direction (`follows`) and round (`turn`).

    A word's pairs are co-located, but those of a word with very many neighbours span several tasks.
    """
    n_pairs = bigrams.select(F.expr("sum(length(pairs)) div 8")).first()[0] or 0
    n_tasks = estimate_task_count(bigrams.sparkSession, 2 * n_pairs, PAIRS_PER_BUCKET)
    # Use a multiple of `ROUNDS_PER_SWEEP` buckets per side so all words in a bucket share a round.
    per_side = ROUNDS_PER_SWEEP * -(-n_tasks // (2 * ROUNDS_PER_SWEEP))

    def emit_both_directions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs, counts in map(from_rows, batches):
            first, second = unpack_pairs(pairs)
            for offset, word, neighbour in (
                (0, first, second),
                (per_side, second, first),
            ):
                buckets = (
                    offset
                    + (word + neighbour // STRETCH_IDS * ROUNDS_PER_SWEEP) % per_side
                )
                yield to_packed_rows(buckets, pack_pairs(word, neighbour), counts)

    return merge_pair_counts(
        bigrams.mapInArrow(emit_both_directions, PACKED_PAIRS_SCHEMA), 2 * per_side
    ).selectExpr(
        "pairs",
        "counts",
        f"bucket < {per_side} AS follows",
        f"bucket % {ROUNDS_PER_SWEEP} AS turn",
    )


def _count_class_pairs(
    bigrams: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(n_classes * n_classes, np.int64)
        for pairs, counts in map(from_rows, batches):
            first, second = unpack_pairs(pairs)
            np.add.at(
                cells,
                classes[first].astype(np.int64) * n_classes + classes[second],
                counts,
            )
        nonzero = np.flatnonzero(cells)
        yield pa.record_batch({"cell": nonzero, "count": cells[nonzero]})

    per_task = bigrams.select("pairs", "counts").mapInArrow(
        count_partition, "cell long, count long"
    )
    totals = per_task.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    pair_counts = np.zeros(n_classes * n_classes)
    pair_counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return pair_counts.reshape(n_classes, n_classes)


def _count_neighbour_classes(
    contexts: DataFrame, classes: np.ndarray, n_classes: int
) -> DataFrame:
    """Count the `neighbours` of each `word` by class, as packed `_CELL_COUNT_DTYPE` arrays.

    Cells are ordered as successor classes, predecessor classes, then the word following itself.
    The caller must sum the counts of duplicate cells.
    """
    n_cells = 2 * n_classes + 1

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs, counts = from_rows(batch)
        word, neighbour = unpack_pairs(pairs)
        lengths = pc.binary_length(batch["pairs"]).to_numpy() // pairs.itemsize
        follows = np.repeat(np.asarray(batch["follows"]), lengths)
        cell = np.where(
            word == neighbour,
            n_cells - 1,
            np.where(follows, 0, n_classes) + classes[neighbour],
        )
        keys, counts = sum_by_key(
            word * n_cells + cell, counts * (follows | (word != neighbour))
        )
        word, cell = np.divmod(keys, n_cells)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        cells = np.rec.fromarrays([cell, counts], _CELL_COUNT_DTYPE)
        runs = unpack_texts(
            cells.tobytes(), np.append(starts, len(cells)) * cells.itemsize
        )
        return pa.record_batch({"word": word[starts], "run": runs.cast(pa.binary())})

    per_batch = contexts.mapInArrow(
        lambda batches: map(count_batch, batches), "word long, run binary"
    )
    return per_batch.groupBy("word").agg(F.collect_list("run").alias("neighbours"))


def _find_best_moves(
    contexts: DataFrame, classes: np.ndarray, pair_counts: np.ndarray, n_reserved: int
) -> pa.Table:
    """Find the best `target` class for each `word` with an improving move, by descending `gain`."""

    def evaluate_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_numpy()
            neighbour_runs = batch["neighbours"]
            data, offsets = pack_texts(neighbour_runs.flatten())
            cells = np.frombuffer(data, _CELL_COUNT_DTYPE)
            row = np.repeat(
                neighbour_runs.value_parent_indices(),
                np.diff(offsets) // cells.itemsize,
            )
            neighbours = np.zeros((len(words), 2 * len(pair_counts) + 1))
            np.add.at(neighbours, (row, cells["cell"]), cells["count"].astype(float))
            current = classes[words]
            target = np.zeros(len(words), np.int32)
            gain = np.zeros(len(words))
            for start in range(0, len(words), _WORD_BATCH_SIZE):
                chunk = slice(start, start + _WORD_BATCH_SIZE)
                gains = _compute_gains(current[chunk], neighbours[chunk], pair_counts)[
                    :, n_reserved:
                ]
                target[chunk], gain[chunk] = n_reserved + gains.argmax(
                    axis=1
                ), gains.max(axis=1)
            best = pa.record_batch(
                {"word": words.astype(np.int32), "target": target, "gain": gain}
            )
            yield best.filter((current >= n_reserved) & (gain > _MIN_GAIN))

    neighbour_counts = _count_neighbour_classes(contexts, classes, len(pair_counts))
    moves = neighbour_counts.mapInArrow(
        evaluate_moves, "word int, target int, gain double"
    ).toArrow()
    return moves.sort_by([("gain", "descending"), ("word", "ascending")])


def _compute_gains(
    current: np.ndarray, neighbours: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    """Compute the log likelihood gain of moving each word to each class, with other words fixed.

    `current` holds each word's class. `neighbours` has one row of counts per word, in the cell
    layout of `_count_neighbour_classes`.
    """
    words = np.arange(len(current))
    right, left, self_counts = np.split(
        neighbours, [len(pair_counts), 2 * len(pair_counts)], axis=1
    )

    def compute_delta(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
        remaining = totals - counts * (current[:, None] == np.arange(len(pair_counts)))
        return _n_log_n(remaining + counts) - _n_log_n(remaining)

    insertion_gains = compute_delta(pair_counts.diagonal(), right + left + self_counts)
    insertion_gains -= 2 * compute_delta(
        pair_counts.sum(axis=1), right.sum(axis=1, keepdims=True) + self_counts
    )
    # Off-diagonal counts can change only for classes that occur next to the word.
    for side, opposite, matrix in (
        (right, left, pair_counts.T),
        (left, right, pair_counts),
    ):
        word, neighbour_class = np.nonzero(side)
        rows, counts, same_class = (
            np.arange(len(word)),
            side[word, neighbour_class],
            neighbour_class == current[word],
        )
        remaining = matrix[neighbour_class]
        remaining[rows, current[word]] -= counts
        remaining[same_class] -= opposite[word[same_class]]
        deltas = _n_log_n(remaining + counts[:, None]) - _n_log_n(remaining)
        deltas[rows, neighbour_class] = 0
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        insertion_gains[word[starts]] += np.add.reduceat(deltas, starts)
    return insertion_gains - insertion_gains[words, current][:, None]


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
