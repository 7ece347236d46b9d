"""Test the distributed language model against an in-memory Kneser-Ney reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from grandstand.llm import arrays, blocks, hash_arrays, lookups, queries
from grandstand.llm.hash_arrays import MappedTable, read_summary, write_shard
from grandstand.llm.language_model import (
    load_language_model,
    score_documents,
    train_language_model,
)
from tests.llm.corpus_support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    ascii_lower,
    make_document_rows,
    random_text,
    read_stored_rows,
    words,
)
from tests.support import assert_rows_equal

START, END = "start of text", "end of text"


def tokenize(text: str | None) -> list[str]:
    return [*words(ascii_lower(text)), END]


class KneserNey:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.counts = Counter()
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                estimates = [
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]
            self.counts.update(counts)
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[k:] for k in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[ngram]
        total = self.totals[ngram[:-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.freed[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def test_scores_match_reference_model(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in read_stored_rows(corpus)}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    reference = KneserNey(
        [text for doc_id, text in texts.items() if doc_id not in held_out], order=3
    )
    n_tokens, expected = reference.words.total(), []
    for doc_id, text in texts.items():
        counts = [reference.words[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 0.5) / (n_tokens + 0.5 * (len(reference.words) + 1)))
            for count in counts
        )
        token_stats = (len(counts), sum(map(bool, counts)), n_tokens)
        expected.append(
            (
                doc_id,
                doc_id in held_out,
                *token_stats,
                unigram_score,
                reference.score(text),
            )
        )
    assert_rows_equal(
        queries.language_model_scores(spark, corpus).drop("perplexity"), expected
    )


@pytest.mark.parametrize("order", [2, 5])
def test_sharded_model_matches_reference_after_save_and_load(
    spark, out, monkeypatch, order
):
    monkeypatch.setattr(blocks, "SHARD_ROWS", 700)
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", order)
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 1000)
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(0, 40), 60) for _ in range(200)),
        *["a copy of a copy"] * 4,
    ]
    train_language_model(
        create_documents_df(spark, make_document_rows(train_texts)), order, out
    )
    rows = make_document_rows([*train_texts[:30], random_text(rng, 300, 200)]) * 2 + [
        {"text": "never seen"}
    ]
    scores_df = score_documents(
        create_documents_df(spark, rows), load_language_model(spark, out)
    ).select("doc_id", "score")
    reference = KneserNey(train_texts, order)
    assert_rows_equal(
        scores_df, [(row.get("doc_id"), reference.score(row["text"])) for row in rows]
    )
    for ngram in reference.ngrams(train_texts[20])[:6]:
        assert sum(
            reference.probability((*ngram[:-1], word))
            for word in (*reference.words, "unknown")
        ) == pytest.approx(1)


def test_remote_models_are_fetched_without_collisions(spark, monkeypatch):
    monkeypatch.setattr(hash_arrays, "_is_mounted", lambda folder: False)
    for texts in (["a b c", "a b"], ["b a", "c c c"]):
        docs_df = create_documents_df(spark, make_document_rows(texts))
        reference = KneserNey(texts, order=3)
        scores_df = score_documents(docs_df, train_language_model(docs_df)).select(
            "doc_id", "score"
        )
        assert_rows_equal(scores_df, enumerate(map(reference.score, texts)))


@pytest.mark.parametrize("order", [2, 4])
def test_oversized_model_is_not_replicated_to_workers(spark, monkeypatch, order):
    monkeypatch.setattr(blocks, "SHARD_ROWS", 700)
    monkeypatch.setattr(
        lookups,
        "make_mappable",
        lambda *_: pytest.fail("A whole table was sent to the workers."),
    )
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(0, 40), 60) for _ in range(200)),
        "buy now " * 500,
    ]
    model = train_language_model(
        create_documents_df(spark, make_document_rows(train_texts)),
        order,
        max_mapped_bytes=0,
    )
    reference = KneserNey(train_texts, order)
    for rows in (
        make_document_rows([*train_texts, random_text(rng, 3000, 200)]) * 2
        + [{"text": "a b"}],
        make_document_rows(["never seen"]),
        [],
    ):
        scores_df = score_documents(
            create_documents_df(spark, rows), model, max_mapped_bytes=0
        )
        known_counts = [
            sum(token in reference.words for token in tokenize(row["text"]))
            for row in rows
        ]
        expected = [
            (row.get("doc_id"), n_known, reference.score(row["text"]))
            for row, n_known in zip(rows, known_counts)
        ]
        assert_rows_equal(scores_df.select("doc_id", "n_known", "score"), expected)


def test_reversed_word_order_increases_held_out_perplexity(spark):
    rng = random.Random(6)
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 20))
        for start in rng.choices(range(200), k=300)
    ]
    model = train_language_model(
        create_documents_df(spark, make_document_rows(texts[1:]))
    )
    held_out = make_document_rows([texts[0], " ".join(reversed(texts[0].split()))])
    original_row, reversed_row = (
        score_documents(create_documents_df(spark, held_out), model)
        .orderBy("doc_id")
        .collect()
    )
    assert 20 * original_row.perplexity < reversed_row.perplexity


@pytest.mark.parametrize("is_remote", [False, True])
def test_mapped_table_returns_stored_values_and_zero_for_missing_keys(
    out, tmp_path, monkeypatch, is_remote
):
    if is_remote:
        filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
        monkeypatch.setattr(
            hash_arrays, "_locate", lambda folder: (filesystem, "table")
        )
    rng = np.random.default_rng(7)
    # Use few distinct hash prefixes so that lookups have to search long ranges.
    hashes = np.unique(rng.integers(0, 1 << 52, 20_000, dtype=np.uint64))
    keys = hashes[::2]
    values = rng.integers(1, 1 << 40, (2, len(hashes[::2])), dtype=np.uint64)
    for shard in (0, 1, 2, 2):
        write_shard(
            out, shard, keys[keys % 3 == shard], values[:, keys % 3 == shard], [shard]
        )
    actual = MappedTable(out, 3, 2).look_up(hashes)
    assert (actual[:, ::2] == values).all() and not actual[:, 1::2].any()
    assert read_summary(out, 2) == [2]
