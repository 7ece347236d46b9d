"""Texts as NumPy arrays, for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """The words of several texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def indices_within_runs(lengths: np.ndarray) -> np.ndarray:
    """For runs laid end to end, each element's index in its own run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    is_edge = np.ones(len(values) + 1, dtype=bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes behind an array of texts or byte strings, and where each value starts in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    return (
        np.frombuffer(data or b"", np.uint8),
        np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1],
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in chunks of about ``CHUNK_BYTES`` of text, which bounds a task's memory. No text is cut."""
    for batch in batches:
        edges = run_offsets(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // CHUNK_BYTES
        )
        for start, end in zip(edges, edges[1:]):
            yield batch[start:end]


def split_words(texts: pa.Array) -> EncodedWords:
    """The runs of characters between ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    parts = lists.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    coded = pc.dictionary_encode(parts if is_word.all() else parts.filter(is_word))
    return EncodedWords(
        coded.dictionary,
        coded.indices.to_numpy(),
        lengths_to_offsets(is_word)[lists.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    spellings = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), dtype=np.uint64, count=len(words)
    )


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of unsigned integer columns, with the constants of SplitMix64."""
    state = np.uint64(0x9E3779B97F4A7C15)
    for column in columns:
        state = state + column
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state ^= state >> np.uint64(shift)
            state *= np.uint64(factor)
        state ^= state >> np.uint64(31)
    return state
