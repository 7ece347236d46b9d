"""Tests that check block-based exact deduplication against direct text comparison."""

from __future__ import annotations

import random

from grandstand.llm import queries
from grandstand.llm.exact_dedup import mark_exact_duplicates
from tests.llm.corpus_support import (
    CLASHING_NAMES,
    create_documents_df,
    ascii_lower,
    make_document_rows,
    run_statement,
)
from tests.support import assert_rows_equal, collect_sorted


def test_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        queries.exact_duplicates(spark, corpus),
        run_statement(corpus, "exact_duplicates"),
    )


def test_identities_map_one_to_one_to_texts_regardless_of_partitioning(spark, settings):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aaAb\n", k=rng.randint(0, 8))) for _ in range(1500)]
    documents_df = create_documents_df(spark, make_document_rows(texts))
    single_partition_rows = collect_sorted(
        mark_exact_duplicates(documents_df, block_chars=2).select("doc_id", "identity")
    )
    pairs = {
        (ascii_lower(texts[doc_id]), identity)
        for doc_id, identity in single_partition_rows
    }
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({identity for _, identity in pairs})
    )

    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert_rows_equal(
        mark_exact_duplicates(documents_df, block_chars=2).select("doc_id", "identity"),
        single_partition_rows,
    )


def test_handles_duplicate_rows_null_ids_and_duplicate_ids(spark):
    rows = [
        *make_document_rows(["a", "A"]) * 2,
        {"text": "a"},
        {"text": "b"},
        {"doc_id": 0, "text": "c"},
    ]
    marked_df = mark_exact_duplicates(create_documents_df(spark, rows))
    expected = [(0, 1, 5, False), (1, 1, 5, True)] * 2 + [
        (None, 1, 5, False),
        (None, None, 1, True),
        (0, 0, 1, True),
    ]
    assert_rows_equal(
        marked_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )
    assert {row[name] for row in marked_df.collect() for name in CLASHING_NAMES} == {
        "mine"
    }
