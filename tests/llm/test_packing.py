"""Test token IDs against the reference tokenizer and packing against sequential best-fit decreasing."""

from __future__ import annotations

import bisect
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from grandstand.llm import packing, queries, tokenizing
from grandstand.llm.packing import assemble_sequences, pack_best_fit
from grandstand.llm.tokenizing import (
    CachingEncoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpus_support import (
    create_documents_df,
    make_document_rows,
    random_text,
    read_stored_rows,
)
from tests.support import assert_rows_equal


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(pieces: list, capacity: int, tolerance: float = 0.01) -> None:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert len(sequence_lengths) <= (1 + tolerance) * sequential_best_fit(
        [piece.length for piece in pieces], capacity
    )


def test_pieces_match_tokenizer_ids_and_are_packed_tightly(spark, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    expected = []
    for row in read_stored_rows(corpus):
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (row["doc_id"], piece_index, start, len(chunk), zlib.crc32(chunk))
            )
    packed_df = queries.sequence_packing(spark, corpus)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert_well_packed(packed_df.collect(), 4096)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_with_small_word_cache_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 300)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(8)
    fragments = [
        *"   \n\t\v\x1c\x85\u00a0^'s.7Ae\u0301\u03a3\u0130\U0001f3df\0",
        "the",
        "<|endoftext|>",
    ]
    encoder = CachingEncoder(tokenizer.to_str())
    for alphabet in (
        fragments,
        fragments,
        [fragment for fragment in fragments if fragment != "^"],
        [" "],
    ):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(200)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("shortest, longest", [(1, 512), (1, 4), (100, 100)])
def test_packing_takes_few_steps_across_length_distributions(
    spark, monkeypatch, as_if_large, shortest, longest
):
    step_calls, original_step = [], packing._step
    monkeypatch.setattr(
        packing,
        "_step",
        lambda state, size: step_calls.append(size) or original_step(state, size),
    )
    rng = random.Random(9)
    pieces_df = spark.createDataFrame(
        [(rng.randint(shortest, longest),) for _ in range(4000)], "length long"
    )
    packed_rows = pack_best_fit(pieces_df, 512).collect()
    assert len(packed_rows) == 4000 and len(step_calls) <= 10
    assert_well_packed(packed_rows, 512)


def test_handles_invalid_lengths_and_column_name_collisions(spark):
    rows = [(n, "a", "b", "c") for n in (None, 0, 9, 5, 3)]
    pieces_df = spark.createDataFrame(
        rows, "length long, id string, size string, offset string"
    )
    unassigned_rows = [(n, "a", "b", None, None) for n in (None, 0, 9)]
    assert_rows_equal(
        pack_best_fit(pieces_df, 8),
        [*unassigned_rows, (5, "a", "b", 0, 0), (3, "a", "b", 5, 0)],
    )


def test_assembled_sequences_include_all_pieces_with_duplicate_rows_and_null_ids(spark):
    rows = make_document_rows([random_text(random.Random(10), 30), None]) * 2 + [
        {"text": "no id"}
    ]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
        16,
        end_id=1,
    )
    piece_counts = Counter()
    for sequence in assemble_sequences(pack_best_fit(pieces_df, 16)).collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        piece_counts.update(
            zip(sequence.doc_ids, (chunk.tobytes() for chunk in chunks))
        )
    assert piece_counts == Counter(
        (piece.doc_id, bytes(piece.ids)) for piece in pieces_df.collect()
    )
    assert piece_counts[1, b"\1\0\0\0"] == 2
