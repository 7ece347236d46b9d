"""Data directory fixtures for the corpus query tests."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus_support import EDGE_CASE_TEXTS, random_text, write_corpus
from tests.support import sample_dir


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a synthetic corpus with nulls, empty and very long texts, duplicates and shared lines."""
    rng = random.Random(1)
    article = random_text(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        article,
        article.upper(),
        article + " more",
        random_text(rng, 60_000),
        "buy now " * 20_000,
    ]
    texts += [
        f"{random_text(rng, 80)}\n Share this page\r\n\n{random_text(rng, 9)} <#1>\nShare this page"
        for _ in range(24)
    ]
    rows = [
        {
            "doc_id": 7 * index - 20,
            "text": text,
            "lang": [None, "en", "xx"][index % 3],
            "source": f"s{index % 12}",
        }
        for index, text in enumerate(texts)
    ]
    rows[-1]["source"] = None
    labels = [{"doc_id": row["doc_id"], "quality": 1} for row in rows[-12:]] + [
        {"doc_id": -1},
        {"quality": 1},
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "x://",
        "HTTP://Example.COM/en/A?b#c",
        "a://com",
        "b://c.net/es/" + "y" * 9000,
    ]
    pages = [{"page_id": index, "url": url} for index, url in enumerate(urls)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=rows, labels=labels, pages=pages
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-documents"))


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return (
        sample_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_corpus")
    )
