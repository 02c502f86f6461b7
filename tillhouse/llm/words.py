"""Vectorized tokenization of text batches within a task, with no per-word Python overhead."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate amount of text a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 2 * 1024 * 1024

WHITESPACE = string.whitespace
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Fibonacci hashing multiplier: the odd integer nearest 2^64 / phi. Mixes low bits into high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _build_byte_classes(separators: str, marks: str = "") -> bytes:
    return bytes(
        0 if chr(b) in separators else 2 if chr(b) in marks else 1 for b in range(256)
    )


# Tokenization modes. A word is a maximal run of bytes of the same class; class 0 is a separator.
SPLIT_ON_WHITESPACE = _build_byte_classes(WHITESPACE)
ISOLATE_PUNCTUATION = _build_byte_classes(WHITESPACE, marks=string.punctuation)
DROP_PUNCTUATION = _build_byte_classes(WHITESPACE + string.punctuation)


@dataclass(frozen=True)
class Words:
    """Tokenized texts as a flat word array. Text `t` spans `bounds[t]` to `bounds[t + 1]`."""

    flat: pa.LargeBinaryArray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes = SPLIT_ON_WHITESPACE) -> Words:
        data, offsets = pack_texts(texts)
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[run_offsets[:-1]] != 0)
        starts = run_offsets[word_runs]
        word_bytes = data.translate(
            None, bytes(b for b in range(256) if not class_table[b])
        )
        flat = unpack_texts(
            word_bytes, lengths_to_offsets(run_offsets[word_runs + 1] - starts)
        )
        return cls(flat, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        encoded = self.flat.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        ids, vocabulary = self.numbered()
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(vocabulary))[ids]


def hash_ngrams(
    values: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and 64-bit hash of each n-gram that lies within a single text."""
    count = max(len(values) - n + 1, 0)
    values = values.astype(np.uint64, copy=False)
    hashes = np.full(count, n, np.uint64)
    for step in range(n):
        hashes += values[step : step + count]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    text_indices = offsets_to_parent_indices(offsets)
    starts = np.flatnonzero(text_indices[:count] == text_indices[n - 1 :])
    return starts, hashes[starts]


def pack_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def unpack_texts(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array by splitting `data` at the given offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `SLICE_BYTES` in its `text` column."""
    for batch in batches:
        yield from (batch[rows] for rows in _compute_slices(batch["text"]))


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one slice at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in _compute_slices(texts)])

    return F.arrow_udf(apply_to_slices, result_type)(text)


def _compute_slices(texts: pa.Array) -> list[slice]:
    starts = lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())[
        :-1
    ]
    split_points = (np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1).tolist()
    return list(map(slice, [0, *split_points], [*split_points, len(texts)]))
