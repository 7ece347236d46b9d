"""Test the filtered Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from grandstand.llm import jaccard_join, queries, shingles
from grandstand.llm.components import connected_components
from grandstand.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpus_support import (
    create_documents_df,
    ascii_lower,
    make_document_rows,
    random_text,
    run_statement,
    words,
)
from tests.support import assert_rows_equal


def shingle_sets(texts: list[str], n_words: int) -> list[set]:
    token_lists = [words(ascii_lower(text)) for text in texts]
    return [
        {
            tuple(tokens[i : i + n_words])
            for i in range(max(len(tokens) - n_words + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]


def brute_force_components(
    texts: list[str], n_words: int, min_percent: int
) -> list[tuple]:
    sets = shingle_sets(texts, n_words)
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and components[a] != components[b]:
            if 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b]):
                low, high = sorted((components[a], components[b]))
                components = [
                    low if component == high else component for component in components
                ]
    return list(zip(range(len(texts)), map(len, sets), components))


def generate_near_duplicates(rng: random.Random, n_texts: int) -> list[str]:
    """Generate small-vocabulary texts by lightly editing earlier ones, so many pairs fall near any threshold."""
    texts = [random_text(rng, rng.randint(1, 120), 30) for _ in range(12)]
    while len(texts) < n_texts:
        tokens = rng.choice(texts).split()
        for _ in range(rng.randint(0, 4)):
            index = rng.randrange(len(tokens) + 1)
            tokens[index : index + rng.randint(0, 2)] = random_text(
                rng, rng.randint(0, 2), 30
            ).split()
        texts.append(" ".join(tokens))
    return rng.sample(texts, len(texts))


def test_result_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        queries.jaccard_components(spark, corpus),
        run_statement(corpus, "jaccard_components"),
    )


@pytest.mark.parametrize("n_words, min_percent", [(3, 90), (5, 80), (1, 95)])
def test_components_match_brute_force_with_frequent_shingles_and_small_blocks(
    spark, monkeypatch, n_words, min_percent
):
    monkeypatch.setattr(shingles, "CROWDED_DOCUMENTS", 20)
    monkeypatch.setattr(shingles, "MAX_CROWDED_SHINGLES", 150)
    monkeypatch.setattr(jaccard_join, "BLOCK_POSTINGS", 5)
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_POSTING", 1)
    texts = generate_near_duplicates(random.Random(n_words), 500)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, make_document_rows(texts)), n_words, min_percent
    )
    assert_rows_equal(groups_df, brute_force_components(texts, n_words, min_percent))


@pytest.mark.parametrize("min_percent", [60, 90])
def test_candidate_filters_keep_all_similar_pairs(spark, min_percent):
    texts = generate_near_duplicates(random.Random(min_percent), 400)
    sets = shingle_sets(texts, 2)
    members = [
        (doc_id, sets.index(shingle_set))
        for doc_id, shingle_set in enumerate(sets)
        if shingle_set
    ]
    pairs = combinations(sorted({set_id for _, set_id in members}), 2)
    sizes = [(a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs]
    edges_df, membership_df = find_similar_pairs(
        create_documents_df(spark, make_document_rows(texts)), 2, min_percent
    )
    assert_rows_equal(
        edges_df,
        [
            (a, b, overlap / union)
            for a, b, overlap, union in sizes
            if 100 * overlap >= min_percent * union
        ],
    )
    assert_rows_equal(membership_df, members)


def test_large_near_duplicate_group_compares_few_pairs_without_repeats(
    spark, monkeypatch
):
    compared_pairs = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs_df, *args):
        compared_pairs.extend(pairs_df.collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    article = random_text(random.Random(5), 200).split()
    texts = [
        " ".join([*article[: n % 200], f"edit{n}", *article[n % 200 + 1 :]])
        for n in range(2000)
    ]
    assert_rows_equal(
        find_near_duplicate_groups(
            create_documents_df(spark, make_document_rows(texts))
        )
        .select("component_id")
        .distinct(),
        [(0,)],
    )
    assert len(set(compared_pairs)) == len(compared_pairs) < 10 * len(texts)


def test_threshold_is_inclusive_and_null_or_ambiguous_ids_never_match(spark):
    rows = [
        *make_document_rows(["a b c d", "a b c d e", "a b c"]) * 2,
        {"text": "a b c d"},
    ]
    rows += [{"doc_id": -9, "text": "a b c d"}, {"doc_id": -9, "text": "x"}]
    docs_df = create_documents_df(spark, rows)
    expected = [(0, 4, 0), (1, 5, 0), (2, 3, 2)] * 2 + [
        (None, 4, None),
        (-9, 4, -9),
        (-9, 1, -9),
    ]
    assert_rows_equal(find_near_duplicate_groups(docs_df, n_words=1), expected)
    assert_rows_equal(
        drop_near_duplicates(docs_df, n_words=1),
        docs_df.filter("doc_id is distinct from 1").distinct(),
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(2000, n) for n in range(1000, 1300)]
        + [(5000, 5000)]
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows_equal(
        components_df,
        [(n, 0) for n in range(301)] + [(n, 1000) for n in (*range(1000, 1300), 2000)],
    )
