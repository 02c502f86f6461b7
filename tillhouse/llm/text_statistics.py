"""Text quality statistics for detecting short, symbol-heavy or repetitive text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import (
    GOLDEN_RATIO_64,
    WHITESPACE,
    Words,
    hash_ngrams,
    offsets_to_parent_indices,
    pack_texts,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the following counts for each text. Texts must not be null.

    - `n_words`: words delimited by ASCII whitespace, and `word_chars`: the code points in them;
    - `n_symbols`: characters in `SYMBOLS`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in any n-gram of `REPEAT_WINDOW` words that repeats within the text.
    """
    words = Words.of(texts)
    data, offsets = pack_texts(texts)
    word_bytes = np.diff(pack_texts(words.flat)[1][words.bounds])
    is_symbol = np.frombuffer(
        data.translate(bytes(b in SYMBOLS for b in range(256))), bool
    )
    counts = (
        words.counts(),
        pc.utf8_length(texts).to_numpy() - (np.diff(offsets) - word_bytes),
        np.diff(np.searchsorted(np.flatnonzero(is_symbol), offsets)),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    )
    return dict(zip(STATISTIC_COLUMNS, counts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim(lines, WHITESPACE)).to_numpy() > 0
    line_ids = lines.dictionary_encode().indices.to_numpy()
    keys = np.sort(
        (offsets_to_parent_indices(lines_by_text.offsets.to_numpy()) << 32 | line_ids)[
            has_word
        ]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count words in repeated n-grams, finding candidates by hash and verifying them exactly."""
    word_ids = words.numbered()[0]
    text_idx = offsets_to_parent_indices(words.bounds)
    starts, hashes = hash_ngrams(word_ids, words.bounds, REPEAT_WINDOW)
    hashes += text_idx[starts].astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(hashes)
    starts = starts[order[_equals_adjacent_row(hashes[None, order])]]

    word_offsets = np.arange(REPEAT_WINDOW)[:, None]
    ngrams = np.vstack([text_idx[starts], word_ids[starts + word_offsets]])
    order = np.lexsort(ngrams)
    starts = starts[order[_equals_adjacent_row(ngrams[:, order])]]

    is_repeat = np.zeros(len(word_ids), bool)
    is_repeat[starts + word_offsets] = True
    return np.bincount(text_idx[is_repeat], minlength=len(words.bounds) - 1)


def _equals_adjacent_row(columns: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(columns.shape[1] + 1, bool)
    equals_previous[1:-1] = (columns[:, 1:] == columns[:, :-1]).all(axis=0)
    return equals_previous[1:] | equals_previous[:-1]
