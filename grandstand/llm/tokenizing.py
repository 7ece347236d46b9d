"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from grandstand.llm.arrays import (
    bytes_and_offsets,
    lengths_to_offsets,
    indices_within_runs,
    split_words,
    iter_text_chunks,
)
from grandstand.llm.text import text_or_empty

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 1_500_000
WORDS_PER_CALL = 256
# Uncached words are joined with this separator and encoded in batches.
WORD_SEPARATOR = "^"


def resolve_tokenizer_path(name: str, base_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``base_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(base_dir or os.environ["TOKENIZER_DIR"], name)


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * ID_TYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class CachingEncoder:
    """A tokenizer wrapper with a bounded cache of token ids per word.

    If the tokenizer discards whitespace, a text is encoded by concatenating the ids of its words, most of which are
    cache hits. Other tokenizers bypass the cache and encode each text in full.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.divider = self._ids(WORD_SEPARATOR)
        probe_ids = self._ids(
            f" {WORD_SEPARATOR} {WORD_SEPARATOR}\t\n\v\f\r {WORD_SEPARATOR}\n"
        )
        self.by_word = len(self.divider) == 1 and np.array_equal(
            probe_ids, self.divider.repeat(3)
        )
        self.known_words = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_binary())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            dtype=ID_TYPE,
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts], pa.large_binary()
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids = self._ids(f" {WORD_SEPARATOR} ".join(words))
        separator_indices = np.flatnonzero(ids == self.divider)
        if len(separator_indices) != len(words) - 1:
            return self._encode_each(words)
        lengths = np.diff(separator_indices, prepend=-1, append=len(ids)) - 1
        return _to_binary_array(
            np.delete(ids, separator_indices), lengths_to_offsets(lengths)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. The cache keeps the first words seen, as frequent words appear early."""
        words = words.cast(pa.large_string())
        word_indices = (
            pc.index_in(self.known_words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(new_words)
        )
        new_word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            new_word_list[i : i + WORDS_PER_CALL]
            for i in range(0, len(new_word_list), WORDS_PER_CALL)
        )
        all_ids = pa.concat_arrays([self.known_ids, *map(self._encode_words, batches)])
        self.known_words = pa.concat_arrays([self.known_words, new_words])[
            :REMEMBERED_WORDS
        ]
        self.known_ids = all_ids[:REMEMBERED_WORDS]
        return all_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if not self.by_word:
            data, offsets = bytes_and_offsets(self._encode_each(texts.to_pylist()))
        else:
            words = split_words(texts)
            data, word_offsets = bytes_and_offsets(
                self._look_up(words.distinct).take(words.codes)
            )
            offsets = word_offsets[words.offsets]
        return data[: offsets[-1]].view(ID_TYPE), offsets // ID_TYPE.itemsize


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into pieces of at most ``max_tokens``.

    Returns doc_id, piece, start, length and ids, where ``ids`` holds little-endian unsigned 32-bit integers.
    No other special tokens are added, so a null or empty text yields only ``end_id``. Texts are never truncated.
    Duplicate rows and null doc ids are processed normally, other columns are ignored, and empty input yields no rows.
    """
    # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the word cache.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = CachingEncoder(
                worker_state.value["definition"]
            )
        for chunk in iter_text_chunks(batches):
            ids, offsets = worker_state.value["encoder"].encode(chunk["text"])
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // max_tokens)
            row_indices = np.repeat(np.arange(len(chunk)), n_pieces)
            piece_indices = indices_within_runs(n_pieces)
            lengths = np.minimum(
                n_tokens[row_indices] - piece_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": _to_binary_array(
                        np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                    ).cast(pa.binary()),
                }
            )

    texts_df = documents.select(
        documents["doc_id"].cast("long"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
