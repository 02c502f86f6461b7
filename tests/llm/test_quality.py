"""Test text statistics against reference counts, and likelihood-ratio filtering on held-out data."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import make_edge_case_documents, split_words
from tests.making import create_df
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.quality import fit_log_ratios, with_quality
from tillhouse.llm.text_statistics import compute_statistics


def expected_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "a\n", "é#", " ", "\n", "\r"])).map(
            "".join
        )
    )
)
def test_statistics_match_reference(texts):
    actual = compute_statistics(pa.array(["skipped", *texts])[1:])
    assert list(zip(*actual.values())) == [expected_statistics(text) for text in texts]


def test_rejects_edge_cases_by_statistics_and_symbol_heavy_text_by_log_ratio(
    spark, odd_corpus
):
    expected = []
    for doc_id, text, _ in make_edge_case_documents():
        stats = expected_statistics(text)
        failed = stats[0] < 10 or 100 * stats[4] > 20 * stats[0]
        expected.append((doc_id, *stats, failed, not failed and "🙂" not in text))
    assert collect_sorted_rows(
        jobs.quality_verdicts(spark, odd_corpus).drop("log_ratio")
    ) == sort_rows(expected)


def test_score_is_mean_log_ratio_and_threshold_is_inclusive(spark):
    docs = create_df(
        spark,
        "doc_id INT, text STRING",
        [(1, "good"), (2, "bad"), (3, "bad"), (4, None)],
    )
    ratios = fit_log_ratios(
        docs, create_df(spark, "id INT", [(1,), (1,), (9,)]), buckets=97
    )
    good_score = np.log((100 / 2 + 97) / 98)
    bad_score = np.log(97 / 98)
    actual = collect_sorted_rows(
        with_quality(docs, ratios, min_log_ratio=0, min_words=0),
        "doc_id",
        "log_ratio",
        "kept",
    )
    assert np.allclose(
        [row[1] for row in actual], [good_score, bad_score, bad_score, 0]
    )
    assert [row[2] for row in actual] == [True, False, False, True]
    assert np.allclose(fit_log_ratios(docs, docs.select("doc_id").limit(0)), 0)


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    ratios = jobs.fit_log_ratios_from_labels(docs, labels.filter("doc_id % 2 = 0"))
    held_out = with_quality(docs, ratios).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = (
        held_out.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    (_, low_quality_pass_rate), (_, high_quality_pass_rate) = collect_sorted_rows(
        pass_rates
    )
    assert low_quality_pass_rate < 0.1 and high_quality_pass_rate > 0.99
