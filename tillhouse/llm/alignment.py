"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

_ORIGIN_BITS = 32


class Alignment(NamedTuple):
    """The best alignment score and its span in the passage (`end` is exclusive)."""

    score: int
    start: int
    end: int


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of `item` and `passage`, storing one matrix row at a time.

    Each cell packs its score into the high bits and its path's start offset into the low bits, so
    taking a maximum propagates both. Gaps within a row are computed as a running maximum after
    subtracting each column's cumulative gap penalty.
    """
    match, mismatch, gap = (score << _ORIGIN_BITS for score in (MATCH, MISMATCH, GAP))
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * gap
    row, best = initial_row, Alignment(0, 0, 0)
    for word in item:
        extended = np.maximum(
            row[:-1] + np.where(passage == word, match, mismatch), row[1:] + gap
        )
        row = initial_row.copy()
        np.maximum(row[1:], extended, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), 1 << _ORIGIN_BITS)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
