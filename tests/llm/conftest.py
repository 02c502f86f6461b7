from __future__ import annotations

import pytest

from tests.llm.corpora import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    documents = make_edge_case_documents()
    labels = [(doc_id, 1, None) for doc_id, _, _ in documents[8::2]] + [
        (None, 1, 0),
        (3, None, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))
