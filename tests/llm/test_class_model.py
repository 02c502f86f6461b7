"""Test model scores against reference counts, and word classes against a known grammar."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted_rows, get_shuffle_records_written
from tests.llm.corpora import split_lowercase_words, make_edge_case_documents
from tests.making import create_df
from tillhouse.llm import class_model, exchange, jobs
from tillhouse.llm.class_model import RESERVED_CLASSES, fit_class_model, score_texts

GRAMMAR = (
    ["the", "a", "my", "no"],
    ["cat", "dog", "fox", "owl"],
    ["runs", "eats", "naps", "hops"],
)


def test_baseline_matches_unigram_reference_on_edge_cases(spark, odd_corpus):
    rows = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 10 == 0,
            [*split_lowercase_words(text), ""],
        )
        for doc_id, text, _ in make_edge_case_documents()
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()
    expected = sort_rows(
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, held_out, tokens in rows
    )
    actual = collect_sorted_rows(jobs.class_model_scores(spark, odd_corpus))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx([row[5] for row in expected])
    assert all(-np.inf < score < 0 for *_, score, _ in actual)


def test_exchange_recovers_word_classes_and_scores_match_reference(spark):
    rng = Random(3)
    texts = [" ".join(rng.choice(words) for words in GRAMMAR * 4) for _ in range(150)]
    texts += [f"the yak{i % 7} naps" for i in range(10)]
    docs = create_df(spark, "doc_id INT, text STRING", enumerate(texts))
    model = fit_class_model(docs, n_classes=5, common_words=14)
    class_by_word = dict(
        zip((word.decode() for word in model.common.to_pylist()), model.classes)
    )
    assert sorted([class_by_word[word] for word in words] for words in GRAMMAR) == [
        [2] * 4,
        [3] * 4,
        [4] * 4,
    ]

    counts = Counter(token for text in texts for token in [*text.split(), ""])
    class_bigrams = Counter(
        pair
        for text in texts
        for pair in pairwise(class_by_word.get(t, 1) for t in ["", *text.split(), ""])
    )

    def compute_probability(prev_word: str, word: str) -> float:
        prev_class = class_by_word.get(prev_word, 1)
        word_class = class_by_word.get(word, 1)
        member_counts = [
            counts[other] + 0.1
            for other in [*counts, "unknown"]
            if class_by_word.get(other, 1) == word_class
        ]
        transition_prob = (class_bigrams[prev_class, word_class] + 0.1) / sum(
            class_bigrams[prev_class, other] + 0.1 for other in range(5)
        )
        return transition_prob * (counts[word] + 0.1) / sum(member_counts)

    assert sum(
        compute_probability("the", word) for word in [*counts, "unknown"]
    ) == pytest.approx(1)
    eval_texts = [
        "the cat runs",
        "runs cat the",
        "my yak6 eats yak0",
        "a unknown hops",
        "",
    ]
    scored = score_texts(
        create_df(spark, "doc_id INT, text STRING", enumerate(eval_texts)), model
    )
    scores = [score for _, score in collect_sorted_rows(scored, "doc_id", "score")]
    assert scores == pytest.approx(
        [
            sum(
                log10(compute_probability(*pair))
                for pair in pairwise(["", *t.split(), ""])
            )
            for t in eval_texts
        ]
    )
    assert scores[0] > scores[1] + 5


def test_clusters_all_words_meeting_min_frequency(spark):
    text = " ".join(f"w{i}" for i in range(9000))
    docs = create_df(
        spark, "doc_id INT, text STRING", enumerate([text] * 20 + ["seldom"] * 19)
    )
    model = fit_class_model(docs, sweeps=1)
    assert (model.classes >= RESERVED_CLASSES).sum() == 9000
    assert model.pairs[class_model.RARE_CLASS].sum() == 19


def test_non_broadcast_words_get_same_classes_and_scores(spark, monkeypatch):
    rng = Random(4)
    grammar = [GRAMMAR[0], [*GRAMMAR[1], "x" * 100], GRAMMAR[2]]
    texts = [" ".join(rng.choice(words) for words in grammar * 4) for _ in range(150)]
    docs = create_df(
        spark,
        "doc_id INT, text STRING",
        enumerate([*texts, "the yak naps", "", "emu a"]),
    )

    def fit_and_score(**options) -> tuple[dict, list]:
        model = fit_class_model(docs, n_classes=5, **options)
        scores = collect_sorted_rows(score_texts(docs, model), "doc_id", "score")
        class_by_word = {
            row.word.decode(): row.word_class for row in model.vocabulary.collect()
        }
        return class_by_word, [score for _, score in scores]

    class_by_word, scores = fit_and_score(common_words=3)
    assert sorted(
        sorted({class_by_word[word] for word in words}) for words in grammar
    ) == [[2], [3], [4]]
    monkeypatch.setattr(class_model, "MAX_COMMON_BYTES", 100)
    assert fit_and_score() == (class_by_word, pytest.approx(scores))


def test_counts_all_bigrams_without_shuffling_one_row_per_bigram(spark):
    rng = Random(6)
    texts = [[f"w{rng.randrange(500)}" for _ in range(1000)] for _ in range(200)]
    docs = create_df(spark, "doc_id INT, text STRING", enumerate(map(" ".join, texts)))
    bigrams = Counter(pair for text in texts for pair in pairwise(["", *text, ""]))
    shuffle_records_before = get_shuffle_records_written(spark)
    model = fit_class_model(docs, n_classes=6, sweeps=1)
    assert (
        0
        < get_shuffle_records_written(spark) - shuffle_records_before
        < len(bigrams) / 2
    )

    class_by_word = dict(
        zip((word.decode() for word in model.common.to_pylist()), model.classes)
    )
    expected = np.zeros((6, 6))
    for (word, next_word), count in bigrams.items():
        expected[class_by_word[word], class_by_word[next_word]] += count
    assert (model.pairs == expected).all()


def test_word_class_is_unchanged_when_neighbours_span_buckets(spark, monkeypatch):
    rng = Random(7)
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(100)) for _ in range(30)]
    docs = create_df(spark, "doc_id INT, text STRING", enumerate(texts))
    expected = fit_class_model(docs, n_classes=6, sweeps=1)
    monkeypatch.setattr(exchange, "STRETCH_IDS", 4)
    monkeypatch.setattr(exchange, "PAIRS_PER_BUCKET", 160)
    actual = fit_class_model(docs, n_classes=6, sweeps=1)
    assert (actual.classes == expected.classes).all() and (
        actual.pairs == expected.pairs
    ).all()


@pytest.mark.parametrize("one_way", [0, 5])
def test_move_gain_matches_recomputed_log_likelihood_change(one_way):
    bigrams = np.random.default_rng(0).integers(0, 9, (8, 8))
    bigrams, classes = bigrams + bigrams.T, np.arange(8) % 3
    bigrams += one_way * np.roll(np.eye(8, dtype=int), 1, axis=1)

    def count_class_bigrams(classes: np.ndarray) -> np.ndarray:
        return np.eye(3)[classes].T @ bigrams @ np.eye(3)[classes]

    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    membership = np.eye(3)[classes]
    neighbours = np.column_stack(
        [off_diagonal @ membership, off_diagonal.T @ membership, bigrams.diagonal()]
    )
    move_log_likelihoods = [
        [
            exchange.log_likelihood(
                count_class_bigrams(np.where(word_mask, target_class, classes))
            )
            for target_class in range(3)
        ]
        for word_mask in np.eye(8, dtype=bool)
    ]
    gains = exchange._compute_gains(classes, neighbours, count_class_bigrams(classes))
    assert np.allclose(
        gains,
        np.array(move_log_likelihoods)
        - exchange.log_likelihood(count_class_bigrams(classes)),
    )


def test_class_model_outperforms_unigram_baseline_on_held_out_text(spark, sample_dir):
    held_out = jobs.class_model_scores(spark, sample_dir("sf0.01")).filter("held_out")
    model_score, baseline_score = held_out.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert model_score > baseline_score
