"""Tests for the corpus operators' command-line interface."""

from __future__ import annotations

from grandstand.llm import cli
from tests.llm.corpus_support import make_document_rows, write_corpus
from tests.support import assert_rows_equal


def test_writes_output_table_named_after_command(spark, tmp_path, out):
    data_dir = write_corpus(tmp_path, documents=make_document_rows(["a b", None]))
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["training_sequences", "--input", data_dir, "--output", out]
        ),
    )
    sequences_df = spark.read.parquet(f"{out}/training_sequences.parquet")
    assert_rows_equal(
        sequences_df.select("n_tokens", "doc_ids", "offsets"), [(4, [0, 1], [0, 3])]
    )
