"""Test that each pipeline stage is applied to the previous stage's output. All documents are synthetic."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from grandstand.llm.corpus import TABLES, read_documents
from grandstand.llm.mixing import Mixture
from grandstand.sources.workspace import materialize_columns
from tests.llm.corpus_support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_document_rows,
    random_text,
    words,
    write_corpus,
)


def test_pipeline_filters_cleans_deduplicates_mixes_and_packs(spark, tmp_path):
    rng = random.Random(12)
    articles = [random_text(rng, 200) for _ in range(60)]
    spam = [
        random_text(rng, 300, 9).replace(" ", f"{n % 3}!!! {random_text(rng, 1)}$ ")
        for n in range(20)
    ]
    texts = [f"{article}\nAccept all cookies" for article in articles] + [
        articles[0] + " again",
        "too short",
        *spam,
    ]
    rows = [
        row | {"source": f"site {row['doc_id'] % 10}"}
        for row in make_document_rows(texts)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[{"doc_id": n, "quality": 1} for n in range(30)],
    )

    docs_df, stage_outputs = read_documents(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_columns(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == list(TABLES["documents"].items())
        stage_outputs.append({row.doc_id: row.text for row in docs_df.collect()})
    filtered, cleaned, deduplicated, mixed = stage_outputs
    assert filtered == dict(enumerate(texts[:61]))
    assert cleaned == dict(enumerate([*articles, texts[60]]))
    assert deduplicated == dict(enumerate(articles))
    assert (
        mixed.items() < deduplicated.items()
        and sum(len(words(text)) for text in mixed.values()) >= 0.8 * 60 * 200
    )
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    ) == sorted(mixed)


def test_keeps_one_copy_of_article_duplicated_across_sites(spark, empty_corpus):
    rng = random.Random(14)
    article = "\n".join(random_text(rng, 40) for _ in range(5))
    rows = [
        row | {"source": f"site {row['doc_id']}"}
        for row in make_document_rows([article] * 12)
    ]
    cleaned_df = corpus_pipeline.remove_shared_lines(
        spark, create_documents_df(spark, rows), empty_corpus
    )
    assert [(row.doc_id, row.text) for row in cleaned_df.collect()] == [(0, article)]


@pytest.mark.parametrize(
    "stage, n_rows",
    list(zip([stage for _, stage in corpus_pipeline.STAGES], [3, 19, 9, 13, 19])),
)
def test_stage_handles_edge_cases_duplicates_null_ids_and_column_name_collisions(
    spark, empty_corpus, monkeypatch, stage, n_rows
):
    monkeypatch.setattr(corpus_pipeline, "TRAINING_MIXTURE", Mixture())
    article = random_text(random.Random(13), 100)
    rows = make_document_rows([*EDGE_CASE_TEXTS[:-1], "x" * 3000, article]) * 2 + [
        {"text": article}
    ]
    assert (
        stage(spark, create_documents_df(spark, rows), empty_corpus).count() == n_rows
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
