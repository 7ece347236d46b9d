"""Pipeline that turns raw documents into a sequence packing plan for training.

Each stage consumes the previous stage's output. Results are materialized in the shared working directory, so losing
an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grandstand.llm import cli
from grandstand.llm.corpus import TABLES, read_documents
from grandstand.llm.jaccard_join import drop_near_duplicates
from grandstand.llm.mixing import mix_sources
from grandstand.llm.quality import filter_by_quality
from grandstand.llm.queries import (
    MIXTURE,
    fit_quality_model,
    build_packing_plan,
    strip_boilerplate,
)
from grandstand.llm.text import has_word
from grandstand.sources.workspace import materialize_columns

DOCUMENT_COLUMNS = list(TABLES["documents"])
# The corpus was just deduplicated, so don't repeat documents; the weights determine which 20% of words is dropped.
TRAINING_MIXTURE = replace(MIXTURE, corpus_share=0.8, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, using labels from ``sf_dir``. Null and empty texts are dropped."""
    return filter_by_quality(
        docs.select(DOCUMENT_COLUMNS), fit_quality_model(docs, sf_dir)
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip cross-site boilerplate and drop boilerplate-only documents. Null and empty texts are kept.

    An article duplicated across many sites is preserved in the first document that contains it.
    """
    cleaned_df = strip_boilerplate(docs.select(DOCUMENT_COLUMNS), keep_originals=True)
    return cleaned_df.filter(
        (col("n_lines_removed") == 0) | has_word(col("text"))
    ).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard similarity threshold of 0.8 on five-word shingles. Null and empty texts are kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the training mixture. Null and empty texts are never selected."""
    return mix_sources(docs.select(DOCUMENT_COLUMNS), TRAINING_MIXTURE).select(
        DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a packed sequence. A null or empty text counts as one end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, clean, deduplicate, mix and pack the documents in a data directory.

    Every stage ignores extra columns and returns empty output for empty input. See each stage's operator for how it
    handles long texts, ties, duplicate rows and null ids, languages and sources.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_columns(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    cli.main([run])
