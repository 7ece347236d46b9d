"""Test format-based PII detection and bootstrapped discovery. All addresses, numbers and identifiers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from grandstand.llm import queries
from grandstand.llm.personal_data import (
    BootstrapSettings,
    bootstrap_instances,
    find_personal_data,
)
from tests.llm.corpus_support import (
    create_documents_df,
    make_document_rows,
    read_stored_rows,
    write_corpus,
)
from tests.support import assert_rows_equal


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_spans(text: str | None) -> list[list[str]]:
    text = text if re.search("[0-9@]", text or "") else ""
    return [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in PII_FORMATS.items()
    ]


def assert_recognised(spark, data_dir: str) -> None:
    results_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, data_dir).collect()
    }
    for row in read_stored_rows(data_dir):
        spans_by_kind = find_expected_spans(row["text"])
        spans, result = sum(spans_by_kind, []), results_by_id.pop(row["doc_id"])
        assert result[1:6] == (
            *map(len, spans_by_kind),
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ), row
        assert [span for span in result.spans.split(",") if span in spans] == spans
        assert re.search("[0-9@]", row["text"] or "") or not result.spans
    assert not results_by_id


def test_detected_spans_match_python_reference(spark, corpus):
    assert_recognised(spark, corpus)


def test_detected_spans_match_python_reference_on_random_fragments(spark, tmp_path):
    rng = random.Random(3)
    fragments = [*"@._-+ ()a\u00e9\U0001f3df", "a@b.c", "1.2", "0255", "256"]
    fragments += ["4111 1111 1111 1111", "+1 555 010 99", "10.0.0.1"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    assert_recognised(
        spark,
        write_corpus(tmp_path, documents=make_document_rows(["a@b.c_d@e.f", *texts])),
    )


def test_long_runs_and_many_matches_take_linear_time(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "x@y" + ".z" * 100_000,
        "a@b.c " * 30_000,
    ]
    pii_df = find_personal_data(create_documents_df(spark, make_document_rows(texts)))
    assert_rows_equal(
        pii_df.selectExpr("doc_id", "size(spans)"), enumerate([0, 0, 0, 1, 30_000])
    )


def discover_pii(spark, texts: list[str], **options) -> dict[str, str]:
    rows = find_personal_data(
        create_documents_df(spark, make_document_rows(texts)), **options
    ).collect()
    spans = [
        (texts[row.doc_id], span)
        for row in rows
        for span in row.spans
        if not span.is_recognised
    ]
    return {text[span.start : span.end]: span.kind for text, span in spans}


def test_bootstrap_learns_patterns_from_seeds_and_discovered_values(spark, as_if_large):
    local_numbers = [f"555-01{n:02d}" for n in range(30)]
    texts = [f"Mobile: +1 202 555 0{n:03d} daily" for n in range(300)]
    texts += [f"mobile: {number} or dial {number}" for number in local_numbers] + [
        "please dial 020 7946 0999 now"
    ]
    texts += [f"order {n}-2020-77" for n in range(20)] + ["order +1 202 555 0001"]
    assert discover_pii(
        spark, texts, settings=BootstrapSettings(max_passes=1)
    ) == dict.fromkeys(local_numbers, "phone")
    assert discover_pii(spark, texts) == dict.fromkeys(
        [*local_numbers, "020 7946 0999"], "phone"
    )


def bootstrap_confidences(
    spark, values_by_pattern: dict[str, list[str]], **options
) -> dict[str, float]:
    """Return the confidence of each discovered value, using the values prefixed with 'seed' as seeds."""
    edges = [
        (pattern, value)
        for pattern, values in values_by_pattern.items()
        for value in values
    ]
    edges_df = spark.createDataFrame(
        edges, "pattern string, value string"
    ).localCheckpoint()
    seeds_df = edges_df.filter("value like 'seed%'").selectExpr(
        "value", "'phone' as kind"
    )
    instances_df = bootstrap_instances(edges_df, seeds_df, BootstrapSettings(**options))
    return {
        row.value: row.confidence
        for row in instances_df.filter("value not like 'seed%'").collect()
    }


def test_bootstrap_continues_until_confidences_converge(spark):
    direct = [f"near{n}" for n in range(25)]
    indirect = [f"far{n}" for n in range(3)]
    actual = bootstrap_confidences(
        spark,
        {
            "call _": [f"seed{n}" for n in range(75)] + direct,
            "dial _": direct + indirect,
        },
    )
    expected = dict.fromkeys(direct, 75 / 77.5) | dict.fromkeys(
        indirect, 75 / 77.5 * 25 / 27.5
    )
    assert actual == pytest.approx(expected, abs=1e-5)


def test_bootstrap_propagates_through_chain_and_logs_when_max_passes_reached(
    spark, caplog
):
    # Each pattern is only trusted once the previous pattern has discovered its value.
    values = ["seed", *(f"link{n}" for n in range(5))]
    chain = {
        f"step{n} _": [*(f"seed{i}" for i in range(9)), *values[n : n + 2]]
        for n in range(5)
    }
    assert set(bootstrap_confidences(spark, chain)) == set(values[1:])
    assert "not settled" not in caplog.text
    assert set(bootstrap_confidences(spark, chain, max_passes=2)) == set(values[1:3])
    assert "not settled after 2 passes" in caplog.text


def test_custom_seeds_can_define_new_pii_kind(spark):
    seed_rows = [(f"AB-100{n}", "badge") for n in range(9)] + [(None, None)]
    seeds_df = spark.createDataFrame(seed_rows, "value string, kind string")
    assert (
        discover_pii(spark, [f"badge AB-100{n}." for n in range(10)], seeds=seeds_df)[
            "AB-1009"
        ]
        == "badge"
    )


def test_duplicates_add_no_pattern_support_and_spans_are_per_row(spark):
    rows = [
        *make_document_rows(["write a@b.cd"]) * 50,
        {"doc_id": 0, "text": "write abc123"},
        {"text": "10.0.0.1"},
    ]
    pii_df = find_personal_data(create_documents_df(spark, rows)).select(
        "doc_id", "spans.kind"
    )
    assert_rows_equal(pii_df, [(0, ["email"])] * 50 + [(0, []), (None, ["ip"])])
