"""Test sparse suffix array deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.making import create_df
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.prefix_doubling import find_tied_suffixes
from tillhouse.llm.repeats import remove_repeats


def reference_remove_repeats(
    texts: list[str | None], window_size: int
) -> list[tuple[int, list, bytes]]:
    """Return the byte length, removed spans and retained bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window_size]
        for text in encoded
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for text in encoded:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"x" * window_size
        retained = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                len(text),
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
                retained,
            )
        )
    return results


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_repeated_passages_match_brute_force_reference(
    spark, side_by_side, odd_corpus, sample_dir, tables
):
    def run_case(_, tables):
        data_dir = odd_corpus if tables == "odd" else sample_dir(tables)
        ids, texts = zip(
            *collect_sorted_rows(
                read_table(spark, data_dir, "documents"), "doc_id", "text"
            )
        )
        expected = [
            (
                doc_id,
                size,
                size - len(retained),
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
            for doc_id, (size, spans, retained) in zip(
                ids, reference_remove_repeats(texts, 200)
            )
        ]
        assert collect_sorted_rows(
            jobs.repeated_passages(spark, data_dir)
        ) == sort_rows(expected)

    side_by_side(run_case)


@pytest.mark.parametrize("size", [3, 21, 200])
def test_near_threshold_duplicates_and_periodic_texts_match_reference(
    spark, side_by_side, size
):
    def run_case(_, size):
        rng = Random(size)

        def generate_noise(length: int) -> str:
            return "".join(
                rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=length)
            )

        source = generate_noise(12 * size)
        texts = [
            source,
            "A" * size,
            "B" * (size + 1),
            "CD" * size,
            "é" * size + generate_noise(size),
        ]
        for period in (1, 2, 3, 7, 40):
            pattern = generate_noise(period)
            for length in (
                size + period - 1,
                size + period,
                size + 3 * period,
                4 * size,
            ):
                periodic_text = (
                    rng.choice([pattern, generate_noise(period)]) * 4 * size
                )[:length]
                texts.append(
                    generate_noise(rng.choice([0, 1, size]))
                    + periodic_text
                    + generate_noise(length % 3 * size)
                )
        for _ in range(60):
            start, length = rng.randrange(10 * size), size + rng.randint(-2, 2)
            duplicate = source[start : start + length]
            texts.append(
                generate_noise(rng.choice([0, size]))
                + duplicate
                + generate_noise(start % 2 * size)
            )
        passage = generate_noise(size + 2)
        texts += [
            passage,
            generate_noise(size) + passage[: size // 2],
            passage[size // 2 :] + generate_noise(size),
        ]

        result = remove_repeats(
            create_df(spark, "doc_id INT, text STRING", enumerate(texts)), size
        )
        actual = [
            (length, [(span["start"], span["end"]) for span in spans], retained)
            for _, length, spans, retained in collect_sorted_rows(result)
        ]
        assert actual == reference_remove_repeats(texts, size)

    side_by_side(run_case)


def test_suffix_ranks_tie_exactly_when_prefixes_match(spark):
    rng, depth = Random(1), 7
    docs = [rng.choices(range(2), k=60) for _ in range(4)]
    rows = [
        (d, position, symbol, depth)
        for d, doc in enumerate(docs)
        for position, symbol in enumerate(doc)
    ]
    by_prefix = defaultdict(list)
    by_rank = defaultdict(list)
    for doc, position, _, _ in rows:
        if position + depth <= 60:
            by_prefix[tuple(docs[doc][position : position + depth])].append(
                (doc, position)
            )
    symbols = create_df(
        spark, "doc BIGINT, position INT, symbol BIGINT, depth INT", rows
    )
    for doc, position, rank in collect_sorted_rows(find_tied_suffixes(symbols)):
        by_rank[rank].append((doc, position))
    assert sorted(by_rank.values()) == sorted(
        suffixes for suffixes in by_prefix.values() if len(suffixes) > 1
    )
