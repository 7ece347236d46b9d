"""Test boilerplate line removal based on distinct site counts. All texts are synthetic."""

from __future__ import annotations

from grandstand.llm import queries
from grandstand.llm.line_dedup import find_boilerplate_lines, remove_boilerplate
from tests.llm.corpus_support import CLASHING_NAMES, create_documents_df, run_statement
from tests.support import assert_rows_equal


def test_result_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        queries.boilerplate_removal(spark, corpus),
        run_statement(corpus, "boilerplate_removal"),
    )


def test_threshold_is_exact_with_low_precision_sketch(spark, as_if_large):
    site_counts = [*range(285, 316), 20, 900]
    rows = [
        {
            "doc_id": site,
            "source": str(site),
            "text": "\n".join(f"on {n}" for n in site_counts if (site + n) % 900 < n),
        }
        for site in range(900)
    ]
    docs_df = create_documents_df(spark, rows)
    remaining_lines = {
        line
        for row in remove_boilerplate(docs_df, 300, sketch_bits=6).collect()
        for line in row.text.splitlines()
    }
    assert remaining_lines == {f"on {n}" for n in site_counts if n < 300}
    boilerplate_df = find_boilerplate_lines(docs_df, 300, sketch_bits=6)
    assert_rows_equal(
        boilerplate_df.filter("is_exact").select("n_sites"),
        [(n,) for n in range(300, 316)],
    )
    assert boilerplate_df.filter("not is_exact").count() == 1


def test_site_threshold_is_halved_for_longer_lines(spark):
    site_counts = {
        "All rights reserved.": 5,
        "Quoted by a few": 4,
        " Thank \t you. ": 9,
        "Yes.": 9,
        "Menu": 10,
    }
    rows = [
        {
            "doc_id": site,
            "source": str(site),
            "text": "\n".join(line for line, n in site_counts.items() if site < n),
        }
        for site in range(10)
    ]
    remaining_lines = {
        line
        for row in remove_boilerplate(create_documents_df(spark, rows)).collect()
        for line in row.text.splitlines()
    }
    assert set(site_counts) - remaining_lines == {"All rights reserved.", "Menu"}


def test_handles_same_site_duplicates_null_sites_and_duplicate_ids(spark):
    rows = [
        *[{"doc_id": 1, "source": "a", "text": "own\nmenu\nown"}] * 3,
        {"doc_id": 1, "source": None, "text": "menu \n\nnews"},
        {"doc_id": None, "source": None, "text": "news\n\n\tmenu"},
        {"doc_id": 2, "source": "a", "text": "menu"},
    ]
    cleaned_df = remove_boilerplate(create_documents_df(spark, rows), min_sites=2)
    expected = [(1, "own\nown", 1)] * 3 + [
        (1, "\nnews", 1),
        (None, "news\n", 1),
        (2, "", 1),
    ]
    assert_rows_equal(cleaned_df.select("doc_id", "text", "n_lines_removed"), expected)
    assert {row[name] for row in cleaned_df.collect() for name in CLASHING_NAMES} == {
        "mine"
    }


def test_keep_originals_preserves_original_lines_and_removes_copied_lines(
    spark, as_if_large
):
    cases = [
        (0, "a", "menu\na story of its own", "a story of its own"),
        *[(1, "a", "menu\nfirst part\n\nsecond part", "first part\n\nsecond part")] * 2,
        (2, "b", "first part\nsecond part\nmenu", ""),
        (3, "c", "first part\nanother end", "another end"),
        (4, "a", "half\nown", "own"),
        (5, "b", "half", ""),
        (None, None, "without a name", "without a name"),
        (6, "a", "without a name", ""),
        (7, "a", None, None),
        (8, "b", "", ""),
    ]
    docs_df = create_documents_df(
        spark,
        [
            {"doc_id": doc_id, "source": site, "text": text}
            for doc_id, site, text, _ in cases
        ],
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=2, keep_originals=True)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(doc_id, expected) for doc_id, _, _, expected in cases],
    )
