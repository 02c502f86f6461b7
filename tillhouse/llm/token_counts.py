"""Count SentencePiece byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list of characters. A heap yields the lowest-ranked adjacent pair to
merge, leftmost first; the token count is the initial symbol count minus the number of merges. This
takes O(n log n) time for n characters, so it scales to very long texts without spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.words import (
    Words,
    lengths_to_offsets,
    pack_texts,
    slice_batches,
    unpack_texts,
)

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"

# Limits for the per-task token count cache: number of words, and word length in characters.
MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_LENGTH = 64


def with_token_counts(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the text's SentencePiece token count, without a shuffle.

    BOS and EOS tokens are not counted, and their literal strings are treated as ordinary text. Null
    or empty text has zero tokens. The count depends only on the full text, so duplicate rows get
    the same count. An existing `n_tokens` column is replaced, other columns are preserved, and
    empty input returns no rows.

    Args:
        model_path: path on the driver to a BPE model with byte fallback.

    Raises:
        ValueError: the model does not tokenize by merging within words.
    """
    model = Path(model_path).read_bytes()
    TokenCounter(model).verify()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(broadcast_model.value)
        for texts in batches:
            chunks = slice_batches([pa.record_batch({"text": texts})])
            yield pa.array(
                np.concatenate([counter.count(chunk["text"]) for chunk in chunks])
            )

    return docs.withColumn(
        "n_tokens", count_tokens(F.make_valid_utf8(null_to_empty(text_col)))
    )


class TokenCounter:
    """Count tokens from BPE merge ranks. SentencePiece only loads the model and normalizes text."""

    def __init__(self, model: bytes) -> None:
        self._library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special_token_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        self._ranks = {
            sp.id_to_piece(piece_id).replace(SPACE_MARK, " "): -sp.get_score(piece_id)
            for piece_id in range(len(sp))
            if not any(check(piece_id) for check in special_token_checks)
        }
        self._count_anew = partial(count_after_merges, self._ranks)
        self._count_known = lru_cache(MAX_CACHED_WORDS)(self._count_anew)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalize = self._library.normalize
        normalized = [
            normalize(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        words = _split_before_spaces(pa.array(normalized, pa.large_string()))
        word_ids, distinct_words = words.numbered()
        count_cached = self._count_known
        count_uncached = self._count_anew
        counts = [
            (
                count_cached(word)
                if len(word) <= MAX_CACHED_WORD_LENGTH
                else count_uncached(word)
            )
            for word in distinct_words.cast(pa.large_string()).to_numpy(
                zero_copy_only=False
            )
        ]
        return np.diff(
            lengths_to_offsets(np.array(counts, np.int64)[word_ids])[words.bounds]
        )

    def verify(self) -> None:
        """Raise ValueError if any piece spans words or sample counts differ from SentencePiece."""
        pieces = list(self._ranks)
        samples = ["".join(pieces[:512]), "".join(pieces[::64]), "\U0010fffd\U0010fffd"]
        expected = [
            len(tokens) for tokens in self._library.encode(samples, num_threads=1)
        ]
        spans_words = any(re.search("[^ ] ", piece) for piece in pieces)
        if spans_words or self.count(pa.array(samples)).tolist() != expected:
            raise ValueError(
                "not a byte-pair model that merges within words and falls back on bytes"
            )


def count_after_merges(ranks: Mapping[str, float], word: str) -> int:
    """Count a word's tokens after BPE merges. Unknown characters count as one token per byte."""
    get_rank, size = ranks.get, len(word)
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapify(heap)
    # Doubly linked list of symbols, each identified by its start offset.
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    n_merges = 0
    while heap:
        _, start, middle, end = heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        n_merges += 1
        if start and (rank := get_rank(word[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], start, end))
        if end < size and (rank := get_rank(word[start : next_start[end]])) is not None:
            heappush(heap, (rank, start, end, next_start[end]))

    n_symbols = size
    if not word.isascii():
        unmerged_chars = (char for i, char in enumerate(word) if next_start[i] == i + 1)
        n_symbols += sum(
            len(char.encode()) - 1 for char in unmerged_chars if char not in ranks
        )
    return n_symbols - n_merges


def _split_before_spaces(texts: pa.Array) -> Words:
    """Split before each run of spaces, since merges never cross that boundary."""
    data, offsets = pack_texts(texts)
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words(
        unpack_texts(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )
