"""Test that token counts match the lengths of SentencePiece encodings."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import sort_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.token_counts import TokenCounter, count_after_merges

PIECES = st.sampled_from(
    [" ", "   ", "▁", "\n", "\r", "the", "aaa", "==", "<s>", "<0x41>", "é", "\x00", "�"]
)


@pytest.fixture(scope="module")
def model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_FILE).read_bytes()


@pytest.fixture(scope="module")
def encode(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model).encode


@pytest.fixture(scope="module")
def counter(model) -> TokenCounter:
    return TokenCounter(model)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(PIECES | st.text(max_size=3)).map("".join), max_size=6))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, encode, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == [
        len(encode(t)) for t in texts
    ]


def test_counts_match_sentencepiece_for_long_words_and_repeated_spaces(counter, encode):
    texts = [
        "ther" * 20_000,
        *(f"a{' ' * length}b{' ' * length}" for length in range(70)),
    ]
    assert counter.count(pa.array(texts)).tolist() == [
        len(encode(text)) for text in texts
    ]


def test_merges_prefer_lowest_rank_then_leftmost_pair():
    assert count_after_merges({"bc": 0, "ab": 1, "cd": 2}, "abcd") == 3
    assert count_after_merges({"bc": 2, "ab": 1, "cd": 0}, "abcd") == 2
    assert count_after_merges({"aa": 0, "ab": 1}, "aaab") == 2


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_token_counts_job_matches_sentencepiece(
    spark, encode, odd_corpus, sample_dir, tables
):
    data_dir = odd_corpus if tables == "odd" else sample_dir(tables)
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        token_count = len(encode(text or ""))
        expected.append(
            (doc_id, len((text or "").encode()), token_count, token_count > 4096)
        )
    assert collect_sorted_rows(jobs.token_counts(spark, data_dir)) == sort_rows(
        expected
    )
