"""Word shingle sets for documents, ordered by ascending document frequency.

Each shingle is encoded as an integer token that sorts by document frequency. Shingles unique to one document sort
first and cannot appear in any intersection, so they count towards the set size and are then dropped. A document with
too many unique shingles cannot be similar to any other, which prunes most documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from grandstand.llm.arrays import (
    hash_rows,
    hash_words,
    lengths_to_offsets,
    indices_within_runs,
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
from grandstand.sources.workspace import materialize_columns

# Shingles in this many documents are hot keys that would skew a shard. The most frequent are pre-ranked and salted.
CROWDED_DOCUMENTS = 1000
MAX_CROWDED_SHINGLES = 1_000_000
# Minimum document frequency within one chunk for a shingle to be a hot-key candidate.
FREQUENT_SHINGLE_THRESHOLD = 3
# A token stores a frequency in its high bits and a serial number in its low bits. Capped frequencies sort as equal.
SERIAL_BITS = 47
MAX_FREQUENCY = (1 << 63 - SERIAL_BITS) - 1


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, plus per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer than n_words words still yields a full shingle.
    padded = np.insert(
        hash_words(words.distinct)[words.codes],
        words.offsets[1:].repeat(n_words - 1),
        0,
    )
    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    starts = lengths_to_offsets(lengths + n_words - 1)[:-1].repeat(
        counts
    ) + indices_within_runs(counts)
    shingles = hash_rows(padded[k:][starts] for k in range(n_words))
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, dtype=bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def profile_sets(texts: DataFrame, n_words: int) -> tuple[DataFrame, np.ndarray]:
    """Return per-row profiles (doc_id, n_shingles, 128-bit set ``digest``) and the hot shingles, rarest first."""

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, offsets = shingle_sets(chunk["text"], n_words)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
            yield pa.record_batch(
                {
                    "id": chunk["doc_id"],
                    "n": np.diff(offsets),
                    "digest": pa.array(digests),
                }
            )
            shingles.sort()
            runs = run_offsets(shingles)
            is_frequent = np.diff(runs) >= FREQUENT_SHINGLE_THRESHOLD
            frequent = shingles[runs[:-1][is_frequent]].view(np.int64)
            counts = np.diff(runs)[is_frequent]
            yield pa.record_batch(
                {
                    "id": frequent,
                    "n": counts,
                    "digest": pa.nulls(len(counts), pa.binary()),
                }
            )

    # A single scan emits both document profiles and shingle counts; the count rows have a null digest.
    stats = materialize_columns(
        texts.mapInArrow(profile_partition, "id long, n long, digest binary")
    )
    hot_shingles = (
        stats.where(col("digest").isNull())
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= CROWDED_DOCUMENTS)
        .orderBy(desc("n"), "id")
        .limit(MAX_CROWDED_SHINGLES)
    )
    profiles = stats.where(col("digest").isNotNull()).toDF(
        "doc_id", "n_shingles", "digest"
    )
    return profiles, hot_shingles.toArrow()["id"].to_numpy()[::-1].view(np.uint64)


def shared_token_sets(
    texts: DataFrame,
    candidates: DataFrame,
    hot_shingles: np.ndarray,
    n_shingles: int,
    n_words: int,
    min_percent: int,
) -> DataFrame:
    """Return doc_id, n_shingles and the sorted ``tokens`` of shingles that occur in more than one row of ``texts``.

    Only ``candidates`` (doc_id, n_shingles) that share at least ``min_percent`` of their shingles are returned.
    The ``n_shingles`` argument is the sum of all set sizes and determines the number of tasks.
    """
    spark = texts.sparkSession
    n_shards = choose_shard_count(spark, n_shingles / 2)
    # Safe to broadcast: at most MAX_CROWDED_SHINGLES hashes.
    hot_index = spark.sparkContext.broadcast(pd.Index(hot_shingles))

    def partition_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, offsets = shingle_sets(chunk["text"], n_words)
            doc_ids = (
                chunk["doc_id"].to_numpy().view(np.uint64).repeat(np.diff(offsets))
            )
            keys = shingles.copy()
            is_hot = hot_index.value.get_indexer(shingles) >= 0
            keys[is_hot] = hash_rows([shingles[is_hot], doc_ids[is_hot]])
            yield partition_into_blocks(keys, n_shards, [shingles, doc_ids])

    def assign_tokens(shard: int, columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        shingles, doc_ids = columns
        codes, distinct = pd.factorize(shingles)
        frequencies = np.bincount(codes)
        hot_ranks = hot_index.value.get_indexer(distinct)
        # Assign serial numbers in hash order so that tokens are deterministic across task retries.
        shared = np.flatnonzero(frequencies > 1)
        shared = shared[np.argsort(distinct[shared])]
        tokens = np.zeros(len(distinct), dtype=np.int64)
        serials = np.arange(len(shared)) * n_shards + shard
        tokens[shared] = (
            np.minimum(frequencies[shared], MAX_FREQUENCY - 1) << SERIAL_BITS | serials
        )
        tokens = np.where(
            hot_ranks >= 0, MAX_FREQUENCY << SERIAL_BITS | hot_ranks, tokens
        )[codes]
        doc_ids = doc_ids[tokens > 0]
        tokens = tokens[tokens > 0]
        yield partition_into_blocks(hash_rows([doc_ids]), n_shards, [doc_ids, tokens])

    def emit_set_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Encode each candidate's set size as a token with frequency 0, so it sorts before the document's other tokens.
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy().view(np.uint64)
            yield partition_into_blocks(
                hash_rows([doc_ids]),
                n_shards,
                [doc_ids, batch["n_shingles"].to_numpy()],
            )

    def build_token_sets(_: int, columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        doc_ids, tokens = columns[:, np.argsort(columns[0])].view(np.int64)
        offsets, records = run_offsets(doc_ids), []
        for start, end, size in zip(
            offsets, offsets[1:], np.minimum.reduceat(tokens, offsets[:-1]).tolist()
        ):
            if (
                size < 1 << SERIAL_BITS
                and 100 * (end - start - 1) >= min_percent * size
            ):
                records.append(
                    {
                        "doc_id": doc_ids[start],
                        "n_shingles": size,
                        "tokens": np.unique(tokens[start:end])[1:],
                    }
                )
        if records:
            yield pa.RecordBatch.from_pylist(records)

    postings = texts.dropna(subset="doc_id").mapInArrow(
        partition_by_shingle, BLOCK_SCHEMA
    )
    tokens = map_shards(postings, n_shards, 2, assign_tokens, BLOCK_SCHEMA).union(
        candidates.mapInArrow(emit_set_sizes, BLOCK_SCHEMA)
    )
    return materialize_columns(
        map_shards(
            tokens,
            n_shards,
            2,
            build_token_sets,
            "doc_id long, n_shingles long, tokens array<long>",
        )
    )
