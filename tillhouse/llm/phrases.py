"""Split texts into phrases at content-defined anchors.

Among every `winnow_len` consecutive positions, the one whose next `gram_len` bytes have the lowest
hash is an anchor (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). A phrase extends from
one anchor to the end of the next anchor's n-gram. A *window* is a substring of the minimum repeat
length, and is assigned to the anchor of its first `winnow_len` positions. At least `core_len` bytes
from that anchor are split identically wherever the window occurs, so the anchors of two equal
windows always have matching phrases over that range.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.words import GOLDEN_RATIO_64, pack_texts

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_POSITION_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Anchors:
    """Anchors for a batch of texts, in position order. All positions are offsets into `data`.

    Periodic text that repeats one phrase has an anchor in every period. Anchors whose windows recur
    in the next two periods are pruned: those windows are guaranteed duplicates and are represented
    by the remaining anchors.

    Attributes:
        data: the concatenated texts, each starting at its entry in `offsets`.
        bounds: the anchors of text `t` range from `bounds[t]` to `bounds[t + 1]`.
        at: the position of each anchor.
        symbol: the 64-bit hash of the anchor's phrase.
        depth: the number of phrases in the anchor's core, which ends at `core_end`; 0 if the text
            ends first.
        first_window: the start position of the first window assigned to the anchor.
        windows: the number of windows assigned to the anchor.
        echoes: the number of immediately preceding windows that belong to pruned anchors.
    """

    data: bytes
    offsets: np.ndarray
    bounds: np.ndarray
    at: np.ndarray
    symbol: np.ndarray
    depth: np.ndarray
    core_end: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray
    echoes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> Anchors:
        gram_len = winnow_len = max(window // 4, 1)
        core_len = window - 2 * (winnow_len - 1)
        data, offsets = pack_texts(texts)
        run_start, run_end, pos = _select_anchors(data, offsets, gram_len, winnow_len)
        text_end = offsets[np.searchsorted(offsets, run_start, "right")]
        in_text = run_start + winnow_len - 1 + gram_len <= text_end
        run_start = run_start[in_text]
        run_end = run_end[in_text]
        pos = pos[in_text]
        text_end = text_end[in_text]

        anchor_idx = np.arange(len(pos))
        last_in_text = np.searchsorted(pos, text_end) - 1
        phrase_end = pos[np.minimum(anchor_idx + 1, last_in_text)] + gram_len
        symbol = _hash_spans(data, pos, phrase_end)
        last_in_core = np.maximum(
            np.searchsorted(pos, pos + core_len - gram_len), anchor_idx + 1
        )
        n_windows = np.maximum(
            np.minimum(run_end, text_end - window + 1) - run_start, 0
        )

        repeat_id = np.cumsum(np.diff(symbol, prepend=symbol[:1]) != 0) + text_end
        repeat_start = pos[np.searchsorted(repeat_id, repeat_id)]
        repeat_end = phrase_end[np.searchsorted(repeat_id, repeat_id, "right") - 1]
        two_periods_ahead = pos + 2 * (phrase_end - gram_len - pos)
        retained = np.flatnonzero(
            (run_start < repeat_start) | (two_periods_ahead + window > repeat_end)
        )
        return cls(
            data,
            offsets,
            bounds=np.searchsorted(pos[retained], offsets),
            at=pos[retained],
            symbol=symbol[retained],
            depth=np.where(last_in_core <= last_in_text, last_in_core - anchor_idx, 0)[
                retained
            ].astype(np.int32),
            core_end=pos[np.minimum(last_in_core, last_in_text)[retained]] + gram_len,
            first_window=run_start[retained],
            windows=n_windows[retained],
            echoes=run_start[retained] - run_start[np.append(0, retained + 1)[:-1]],
        )


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    spans = zip(starts.tolist(), ends.tolist())
    return np.array([digest(data[start:end]) for start, end in spans], np.uint64).view(
        np.int64
    )


def _select_anchors(
    data: bytes, offsets: np.ndarray, gram_len: int, winnow_len: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor of each run of positions that select the same anchor."""
    padded = data + bytes(winnow_len + 8)
    multiplier = GOLDEN_RATIO_64 << np.uint64(8 * max(8 - gram_len, 0))
    anchor_pos = np.empty(len(data), np.uint32)
    for start in range(0, len(data), _POSITION_BATCH_SIZE):
        end = min(start + _POSITION_BATCH_SIZE, len(data))
        # Any hash of the n-gram works, and hashing only its first eight bytes is cheapest.
        keys = (
            np.ndarray(end - start + winnow_len - 1, "<u8", padded, start, (1,))
            * multiplier
        )
        keys &= ~_POSITION_MASK
        keys |= np.arange(start, start + len(keys), dtype=np.uint64)
        covered = 1
        while covered < winnow_len:
            step = min(covered, winnow_len - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        anchor_pos[start:end] = keys

    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(anchor_pos[1:], anchor_pos[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:], anchor_pos[boundaries[:-1]].astype(np.int64)
