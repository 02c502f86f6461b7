"""Test that exact and edited copies of benchmark items are detected without false positives."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import make_edge_case_documents, generate_text, write_corpus
from tests.making import create_df
from tillhouse.llm import decontamination, jobs
from tillhouse.llm.alignment import smith_waterman
from tillhouse.sources.scratch import materialize

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def best_local_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@settings(deadline=None, derandomize=True, database=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_full_matrix_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == best_local_score(item, passage)
        == best_local_score(item, passage[start:end])
    )


def test_detects_benchmark_overlaps_among_edge_case_documents(spark, tmp_path):
    item_words = generate_text(101, 40).split()
    other_item = generate_text(102, 16)
    with_substitutions = [
        "changed" if i % 5 == 4 else word for i, word in enumerate(item_words)
    ]
    with_indels = [
        f"{word} well" if i % 6 == 5 else word
        for i, word in enumerate(item_words)
        if i != 20
    ]
    injected_texts = [
        f"{generate_text(103, 25_000)} {' '.join(item_words)}",
        " - ".join(item_words).upper(),
        f"{generate_text(104, 50)} {' '.join(with_substitutions)} {generate_text(105, 50)}",
        " ".join(with_indels),
        f"{generate_text(106, 50)} {' '.join(item_words[10:25])}",
        f"{other_item} {generate_text(107, 900)} {' '.join(item_words)}",
        f"{generate_text(108, 50)} {' '.join(item_words[:5])} {generate_text(109, 50)}",
    ]
    documents = make_edge_case_documents() + [
        (1000 + i, text, "web") for i, text in enumerate(injected_texts)
    ]
    items = [
        (7, " ".join(item_words)),
        (7, " ".join(item_words)),
        (None, other_item),
        (8, None),
        (9, "One"),
        (10, ""),
    ]
    report = jobs.benchmark_overlaps(
        spark, write_corpus(tmp_path, documents=documents, benchmark=items)
    )
    actual = collect_sorted_rows(report)
    assert len(actual) == len(documents)
    assert {row[8:] for row in actual} == {(None, 0, None, None)}
    assert [(row[0], *row[2:5], *row[6:8]) for row in actual if row[1]] == [
        (1000, 1, 7, 80, 25_000, 25_040),
        (1001, 1, 7, 80, 0, 40),
        (1002, 1, 7, 57, 50, 89),
        (1003, 1, 7, 71, 0, 45),
        (1004, 1, 7, 30, 50, 65),
        (1005, 2, 7, 80, 916, 956),
    ]


def test_detects_frequent_item_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    item = generate_text(110, 30)
    rows = [
        (doc_id, item if doc_id % 3 else generate_text(doc_id, 30))
        for doc_id in range(60)
    ]
    docs = create_df(spark, "doc_id INT, text STRING", rows)
    overlaps = decontamination.find_overlaps(
        docs, create_df(spark, "item_id INT, text STRING", [(1, item)])
    )
    assert (
        collect_sorted_rows(decontamination.drop_contaminated(docs, overlaps))
        == rows[::3]
    )


def test_document_containing_entire_benchmark_is_aligned_in_short_passages(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [(item_id, generate_text(1000 + item_id, 30)) for item_id in range(400)]
    partial_item = " ".join(items[0][1].split()[:15])
    benchmark_dump = (1, " ".join([*(text for _, text in items), partial_item]))
    overlaps = decontamination.find_overlaps(
        create_df(spark, "doc_id INT, text STRING", [benchmark_dump, benchmark_dump]),
        create_df(spark, "item_id INT, text STRING", items),
    )
    assert collect_sorted_rows(
        overlaps, "item_id", "score", "start_word", "end_word"
    ) == sort_rows(
        [(item_id, 60, 30 * item_id, 30 * item_id + 30) for item_id, _ in items]
    )
    (passages,) = [df for df in materialized_dfs if "words" in df.columns]
    max_passage_words = passages.selectExpr("max(size(words))").first()[0]
    assert max_passage_words <= decontamination.PASSAGE_WORDS + 4 * 30


def test_flags_duplicated_items_but_not_template_only_matches(spark):
    template = generate_text(120, 14)
    duplicate_text = generate_text(121, 30)
    items = [
        (item_id, f"{template} {generate_text(2000 + item_id, 40)}")
        for item_id in range(40)
    ]
    duplicate_items = [(item_id, duplicate_text) for item_id in range(40, 60)]
    rows = [
        (1, f"{generate_text(122, 50)} {template}"),
        (2, items[5][1]),
        (3, duplicate_text),
    ]
    docs = create_df(spark, "doc_id INT, text STRING", rows)
    overlaps = decontamination.find_overlaps(
        docs, create_df(spark, "item_id INT, text STRING", items + duplicate_items)
    )
    report = decontamination.contamination_report(docs, overlaps)
    assert collect_sorted_rows(
        report, "doc_id", "n_items", "item_id", "similarity"
    ) == [
        (1, 0, None, 0.0),
        (2, 1, 5, 1.0),
        (3, 20, 40, 1.0),
    ]


def test_passage_shared_by_many_items_is_matched_once_and_reported_separately(spark):
    frequent_prefix = generate_text(130, 14)
    infrequent_prefix = generate_text(131, 14)
    items = [
        (n, f"{frequent_prefix} {generate_text(3000 + n, 39 if n == 9 else 40)}")
        for n in range(17)
    ]
    items += [
        (n, f"{infrequent_prefix} {generate_text(3000 + n, 40)}") for n in range(20, 36)
    ]
    rows = [
        (1, f"{generate_text(132, 50)} {frequent_prefix}"),
        (2, infrequent_prefix),
        (3, generate_text(133, 50)),
    ]
    docs = create_df(spark, "doc_id INT, text STRING", rows)
    overlaps = materialize(
        decontamination.find_overlaps(
            docs, create_df(spark, "item_id INT, text STRING", items)
        )
    )
    report = decontamination.contamination_report(docs, overlaps)
    assert collect_sorted_rows(report, "doc_id", "n_items", *report.columns[8:]) == [
        (1, 0, 9, 28, 50, 64),
        (2, 16, None, 0, None, None),
        (3, 0, None, 0, None, None),
    ]
    assert collect_sorted_rows(overlaps.filter("shared"), "item_id") == [(9,)]
    assert (
        collect_sorted_rows(decontamination.drop_contaminated(docs, overlaps))
        == rows[::2]
    )
