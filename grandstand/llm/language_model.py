"""Perplexity under an interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998).

Spark counts every n-gram in the training texts, without pruning. N-grams are pre-aggregated in each task and sharded
by their own hash, so no word or context becomes a hot key. Each shard stores its counts as sorted hash arrays and
emits the statistics needed by the next lower order. Scoring memory-maps those arrays and requires no shuffle unless
the model is too large for one machine.

Tokens are the words of a text, ASCII-lowercased, followed by one end token. Each text is left-padded with start
symbols. Lower orders use continuation counts: the number of distinct tokens that precede the n-gram.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from grandstand.llm.arrays import (
    EncodedWords,
    hash_rows,
    hash_words,
    run_offsets,
    split_words,
    iter_text_chunks,
)
from grandstand.llm.blocks import (
    BLOCK_SCHEMA,
    partition_into_blocks,
    map_shards,
    choose_shard_count,
)
from grandstand.llm.hash_arrays import read_summary, write_shard
from grandstand.llm.lookups import (
    MAX_MAPPED_BYTES,
    Lookup,
    StoredTable,
    Tables,
    map_with_tables,
)
from grandstand.llm.text import text_or_empty
from grandstand.sources.markers import qualify_path, read_marker, write_marker
from grandstand.sources.workspace import new_temp_path, eager_shuffle_cleanup

# ID 0 is reserved for out-of-vocabulary words.
START_ID, FIRST_WORD_ID = 1, 2
# Used when the counts are too sparse or yield non-positive discount estimates.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Values per n-gram: its count, then its context statistics (sum of successor counts, N1, N2 and N3+).
N_VALUE_COLUMNS = 5
# About one word in four remains to be shuffled after map-side aggregation.
BYTES_PER_SHUFFLED_WORD = 24


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a model stored in the tables ``<stem>-words`` and ``<stem>-order-<n>``.

    ``n_shards`` and ``discounts`` have one entry per order, starting at 1. All lists are empty if trained on no rows.
    """

    stem: str
    n_tokens: int
    n_distinct: int
    n_shards: list[int]
    discounts: list[list[float]]
    empty_context: list[int]


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Tokenize each text and append an end token, encoded as the empty string so it cannot collide with a word."""
    words = split_words(pc.ascii_lower(texts))
    return EncodedWords(
        pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _pad_with_start_symbols(
    tokens: EncodedWords, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with start symbols (the next unused code); return the codes and the real token positions."""
    codes = np.insert(
        tokens.codes, tokens.offsets[:-1].repeat(order - 1), len(tokens.distinct)
    )
    return codes, np.flatnonzero(codes < len(tokens.distinct))


def _aggregate_ngrams(
    hashes: np.ndarray, ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group n-grams by hash and sum their values, returning the result sorted by hash."""
    sort_idx = np.argsort(hashes)
    starts = run_offsets(hashes[sort_idx])[:-1]
    sums = np.array([np.add.reduceat(column[sort_idx], starts) for column in values])
    return hashes[sort_idx[starts]], ids.take(sort_idx[starts], axis=1), sums


def _aggregate_and_partition(
    ids: np.ndarray, values: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    hashes, ids, values = _aggregate_ngrams(hash_rows(ids), ids, values)
    return partition_into_blocks(hashes, n_shards, [*ids, *values])


def _summarize_counts(counts: np.ndarray) -> list[int]:
    """Return the total count, followed by the counts of counts for 1, 2, 3, 4 and 5+."""
    return [
        counts.sum(),
        *np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:],
    ]


def _sum_shard_summaries(spark: SparkSession, table: str, n_shards: int) -> list[int]:
    def read_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "summary": [
                        read_summary(table, shard) for shard in batch["id"].to_pylist()
                    ]
                }
            )

    summaries = spark.range(n_shards).mapInArrow(read_summaries, "summary array<long>")
    return list(summaries.agg(*(F.sum(col("summary")[i]) for i in range(6))).first())


def _store_vocabulary(texts: DataFrame, table: str, n_shards: int) -> None:
    """Write the ID and count of each word. Frequent words get small IDs so that n-grams compress well."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = _tokenize(chunk["text"])
            hashes = hash_words(tokens.distinct)
            yield partition_into_blocks(
                hashes, n_shards, [hashes, np.bincount(tokens.codes)]
            )

    def store_shard(shard: int, columns: np.ndarray) -> list[pa.RecordBatch]:
        hashes, _, (counts,) = _aggregate_ngrams(columns[0], columns[:1], columns[1:])
        ranks = np.argsort(np.argsort(~counts, kind="stable")).astype(np.uint64)
        ids = FIRST_WORD_ID + ranks * n_shards + shard
        write_shard(
            table, shard, hashes, np.array([ids, counts]), _summarize_counts(counts)
        )
        return []

    _force_evaluation(
        map_shards(
            texts.mapInArrow(count_words, BLOCK_SCHEMA),
            n_shards,
            2,
            store_shard,
            BLOCK_SCHEMA,
        )
    )


def _word_lookup(table: str, n_shards: int) -> Lookup:
    return Lookup(
        [StoredTable(table, n_shards, 2)],
        lambda chunk, _: [hash_words(_tokenize(chunk["text"]).distinct)],
    )


def _force_evaluation(df: DataFrame) -> None:
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.format("noop").mode("overwrite").save()


def _lower_order_contributions(
    ids: np.ndarray, counts: np.ndarray, is_highest: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the contributions of distinct n-grams to their suffix and context statistics.

    At the highest order, a context's total successor count equals its frequency as a suffix. The total is therefore
    emitted with the suffix, and the many singletons need no context record; ``_store_ngrams`` infers their number.
    """
    is_seen = counts > 0
    ids, counts = ids[:, is_seen], counts[is_seen]
    emit_total = ids[-2] == START_ID if is_highest else np.ones(len(counts), dtype=bool)
    emit_context = emit_total | (counts > 1)
    emitted = counts[emit_context]
    values = np.zeros((N_VALUE_COLUMNS, len(counts) + len(emitted)), dtype=np.uint64)
    suffix_values = values[:, : len(counts)]
    context_values = values[:, len(counts) :]
    suffix_values[0], suffix_values[1] = 1, counts * is_highest
    context_values[1:] = (
        emitted * emit_total[emit_context],
        emitted * (emitted > 1),
        emitted == 2,
        emitted > 2,
    )
    return np.hstack([ids[1:], ids[:-1, emit_context]]), values


def _store_ngrams(
    stem: str, n_shards: Sequence[int], n: int, shard: int, columns: np.ndarray
) -> Iterator[pa.RecordBatch]:
    hashes, ids, values = _aggregate_ngrams(
        hash_rows(columns[:n]), columns[:n], columns[n:]
    )
    is_highest = n == len(n_shards)
    if not is_highest:
        # values[2] initially holds the sum of successor counts above 1; subtract it from the total to get N1.
        values[2] = values[1] - values[2]
    write_shard(
        f"{stem}-order-{n}", shard, hashes, values, _summarize_counts(values[0])
    )
    if n > 1:
        yield _aggregate_and_partition(
            *_lower_order_contributions(ids, values[0], is_highest), n_shards[n - 2]
        )


def _estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts D1, D2 and D3+ from the number of n-grams with counts 1 to 4."""
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        estimates = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        if min(estimates) > 0:
            return estimates
    return list(FALLBACK_DISCOUNTS)


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    folder: str | None = None,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> LanguageModel:
    """Train a model on all rows and save it to ``folder``, by default a new directory in the shared workspace.

    Workers memory-map the full vocabulary only if it fits in ``max_mapped_bytes``; the model is the same either way.

    A null or empty text counts as one end token. Texts are not truncated, duplicate rows are all counted, and only
    the text column is read. A model trained on empty input assigns probability 1 to every token.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of 2 or more.")
    spark = documents.sparkSession
    folder = qualify_path(spark, folder or new_temp_path(spark, "language-model"))
    # A unique prefix keeps any existing model in the folder intact until this one is complete.
    stem = f"{folder}/{uuid.uuid4().hex}"
    texts = documents.select(text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    if n_bytes is None:
        model = LanguageModel(stem, 0, 0, [], [], [])
    else:
        model = _build_model(texts, n_bytes, order, stem, max_mapped_bytes)
    write_marker(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def _build_model(
    texts: DataFrame, n_bytes: int, order: int, stem: str, max_mapped_bytes: int
) -> LanguageModel:
    spark = texts.sparkSession
    vocab = f"{stem}-words"
    n_word_shards = choose_shard_count(spark, n_bytes / BYTES_PER_SHUFFLED_WORD)
    _store_vocabulary(texts, vocab, n_word_shards)
    n_tokens, *counts_of_counts = _sum_shard_summaries(spark, vocab, n_word_shards)
    n_shards = [n_word_shards] + [choose_shard_count(spark, n_tokens)] * (order - 1)

    def count_ngrams(chunk: pa.RecordBatch, tables: Tables) -> pa.RecordBatch:
        tokens = _tokenize(chunk["text"])
        codes, positions = _pad_with_start_symbols(tokens, order)
        ids = np.append(
            tables[0].look_up(hash_words(tokens.distinct))[0], START_ID
        ).astype(np.uint64)[codes]
        ngrams = np.array([ids[positions - lag] for lag in reversed(range(order))])
        return _aggregate_and_partition(
            ngrams, np.ones((1, len(positions)), dtype=np.uint64), n_shards[-1]
        )

    blocks = map_with_tables(
        texts,
        [_word_lookup(vocab, n_word_shards)],
        count_ngrams,
        BLOCK_SCHEMA,
        max_mapped_bytes,
    )
    for n in range(order, 0, -1):
        n_columns = n + (1 if n == order else N_VALUE_COLUMNS)
        blocks = map_shards(
            blocks,
            n_shards[n - 1],
            n_columns,
            partial(_store_ngrams, stem, n_shards, n),
            BLOCK_SCHEMA,
        )
    _force_evaluation(blocks)

    summaries = [
        _sum_shard_summaries(spark, f"{stem}-order-{n}", n_shards[n - 1])
        for n in range(1, order + 1)
    ]
    total, n1, n2, *n3_plus = summaries[0]
    discounts = [_estimate_discounts(*summary[1:5]) for summary in summaries]
    return LanguageModel(
        stem,
        n_tokens,
        sum(counts_of_counts),
        n_shards,
        discounts,
        [total, n1, n2, sum(n3_plus)],
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that ``train_language_model`` saved to ``folder``."""
    metadata_json = read_marker(spark, f"{folder}/model.json")
    if not metadata_json:
        raise FileNotFoundError(f"There is no finished language model in {folder}.")
    model = LanguageModel(**json.loads(metadata_json))
    return replace(
        model, stem=f"{qualify_path(spark, folder)}/{posixpath.basename(model.stem)}"
    )


def _interpolate(
    counts: np.ndarray,
    context: Sequence,
    discounts: Sequence[float],
    p_lower: np.ndarray,
) -> np.ndarray:
    """Interpolate discounted counts with lower-order probabilities. Unseen contexts back off to the lower order."""
    total, *counts_of_counts = context
    discounted_counts = counts - np.array([0, *discounts]).take(counts, mode="clip")
    backoff_mass = sum(discount * n for discount, n in zip(discounts, counts_of_counts))
    return np.where(
        total > 0,
        (discounted_counts + backoff_mass * p_lower) / np.maximum(total, 1),
        p_lower,
    )


def _ngram_hashes(
    ids: np.ndarray, codes: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the lookup hashes for each order: one per code for unigrams, otherwise one per n-gram end position.

    ``ids`` holds the IDs of the distinct tokens. Values of n-grams that cross a text boundary are never used.
    """
    ids = np.append(ids, START_ID).astype(np.uint64)
    yield hash_rows([ids])
    for n in range(2, order + 1):
        yield hash_rows(np.roll(ids[codes], lag) for lag in reversed(range(n)))


def _token_probabilities(
    model: LanguageModel, tables: Tables, tokens: EncodedWords, ids: np.ndarray
) -> np.ndarray:
    """Return the conditional probability of each token given its context."""
    codes, positions = _pad_with_start_symbols(tokens, len(tables))
    probabilities = 1 / (model.n_distinct + 1)
    context = model.empty_context
    for table, discounts, hashes in zip(
        tables, model.discounts, _ngram_hashes(ids, codes, len(tables))
    ):
        values = (
            table.look_up(hashes).take(codes, axis=1)
            if table is tables[0]
            else table.look_up(hashes)
        )
        probabilities = _interpolate(
            values[0].take(positions), context, discounts, probabilities
        )
        context = values[1:].take(positions - 1, axis=1)
    return probabilities


def _build_lookups(model: LanguageModel) -> list[Lookup]:
    """Build the word ID lookup, followed by the n-gram lookup that depends on those IDs."""
    order = len(model.n_shards)

    def hash_ngrams(chunk: pa.RecordBatch, tables: Tables) -> Iterator[np.ndarray]:
        tokens = _tokenize(chunk["text"])
        ids, _ = tables[0].look_up(hash_words(tokens.distinct))
        return _ngram_hashes(ids, _pad_with_start_symbols(tokens, order)[0], order)

    ngrams = [
        StoredTable(
            f"{model.stem}-order-{n}", n_shards, 1 if n == order else N_VALUE_COLUMNS
        )
        for n, n_shards in enumerate(model.n_shards, start=1)
    ]
    return (
        [
            _word_lookup(f"{model.stem}-words", model.n_shards[0]),
            Lookup(ngrams, hash_ngrams),
        ]
        if order
        else []
    )


def _score(
    model: LanguageModel, chunk: pa.RecordBatch, tables: Tables
) -> pa.RecordBatch:
    tokens = _tokenize(chunk["text"])
    counts = np.zeros(len(tokens.distinct))
    probabilities = np.ones(len(tokens.codes))
    if tables:
        ids, counts = tables[0].look_up(hash_words(tokens.distinct))
        probabilities = _token_probabilities(model, tables[1:], tokens, ids)
    unigram_scores = np.log10(
        (counts + 0.5) / (model.n_tokens + 0.5 * (model.n_distinct + 1))
    )
    sum_per_text = partial(np.add.reduceat, indices=tokens.offsets[:-1])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(tokens.offsets),
            "n_known": sum_per_text((counts > 0)[tokens.codes], dtype=np.int64),
            "unigram_score": sum_per_text(unigram_scores[tokens.codes]),
            "score": sum_per_text(np.log10(probabilities)),
        }
    )


def score_documents(
    documents: DataFrame, model: LanguageModel, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Score each input row, returning doc_id, n_tokens, n_known, unigram_score, score and perplexity.

    ``score`` is the text's log10 probability under the model, and ``n_known`` counts its in-vocabulary tokens. All
    out-of-vocabulary words share one extra vocabulary entry. ``unigram_score`` is a baseline: the log10 probability
    under a unigram model with add-0.5 smoothing. If the model exceeds ``max_mapped_bytes``, each task memory-maps
    one shard at a time, which requires shuffles but gives the same scores.

    A null or empty text counts as one end token. Texts are not truncated. Duplicate rows and null IDs are scored
    normally, other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    scores = map_with_tables(
        texts, _build_lookups(model), partial(_score, model), schema, max_mapped_bytes
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
