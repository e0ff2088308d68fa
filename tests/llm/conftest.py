"""Fixtures for the edge-case, empty, long-text and sample corpora."""

from __future__ import annotations

import pytest

from tests.llm.support import edge_case_documents, edge_case_labels, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), edge_case_documents(), edge_case_labels()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), [], [])


@pytest.fixture(scope="session")
def long_corpus(tmp_path_factory) -> str:
    """Texts of about 1 MB each, on which any quadratic-time step would take hours."""
    numbered_lines = "\n".join(f"Line {i}." for i in range(100_000))
    texts = ["x" * 10**6, " " * 10**6, "a " * 500_000, "$!" * 500_000, numbered_lines]
    documents = [{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    labels = [
        {"doc_id": i, "quality": i % 2, "toxic": i % 2} for i in range(len(texts))
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents, labels)


@pytest.fixture(params=["sample_dir", "odd_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
