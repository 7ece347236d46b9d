"""Queries that apply the LLM operators to the tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from grandstand.llm.corpus import read_corpus_table, read_documents
from grandstand.llm.exact_dedup import mark_exact_duplicates, normalised_text
from grandstand.llm.jaccard_join import find_near_duplicate_groups
from grandstand.llm.language_model import score_documents, train_language_model
from grandstand.llm.licenses import scan_licenses
from grandstand.llm.line_dedup import remove_boilerplate
from grandstand.llm.mixing import Mixture, mix_sources
from grandstand.llm.packing import assemble_sequences, pack_best_fit
from grandstand.llm.personal_data import KINDS, find_personal_data
from grandstand.llm.quality import (
    fit_log_ratios,
    evaluate_quality,
    select_trusted_documents,
)
from grandstand.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from grandstand.llm.url_filter import UrlRule, apply_url_rules, site_rules

MIXTURE = Mixture(
    domain_of_source={
        **dict.fromkeys(("src12", "src13", "src14", "src15", "src16"), "books"),
        **dict.fromkeys(("src17", "src18", "src19"), "encyclopedias"),
    },
    domain_weights={"web": 0.6, "books": 0.25, "encyclopedias": 0.15},
    language_weights={"en": 55, "de": 15, "fr": 15, "es": 15},
    max_epochs=2,
)

SEQUENCE_TOKENS = 4096
TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

SITES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Fallback blocklist when no site rule matches: gambling, adult, spam and advertising hosts, and non-content pages.
BLOCKED_URL_GLOBS = (
    "*casino**",
    "*-bets.**",
    "*.adult**",
    "*porn**",
    "*-pills.**",
    "*.spam**",
    "*.ads.**",
    "*.ads-**",
    "**/wp-admin/**",
    "**/login",
    "**.exe",
    r"**\?**sessionid=**",
)


def source_mixture(
    spark: SparkSession, data_dir: str, mixture: Mixture = MIXTURE
) -> DataFrame:
    """Sample to the target weights, one row per document and epoch. The default budget is the corpus word count."""
    return mix_sources(read_documents(spark, data_dir), mixture)


def strip_boilerplate(documents: DataFrame, keep_originals: bool = False) -> DataFrame:
    """Apply ``remove_boilerplate`` and recompute n_chars."""
    cleaned = remove_boilerplate(documents, keep_originals=keep_originals)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and count each document's lines that occur in ten sources (five for lines of three or more words)."""
    return strip_boilerplate(read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document mentions or declares."""
    return scan_licenses(read_documents(spark, data_dir)).drop("matches")


def _tokenize_documents(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokenize_into_pieces(
        documents,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a training sequence and offset, replacing its token ids with a checksum."""
    pieces = _tokenize_documents(documents, tokenizer_dir)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed training sequences with their token ids."""
    return assemble_sequences(
        pack_best_fit(
            _tokenize_documents(read_documents(spark, data_dir), tokenizer_dir),
            SEQUENCE_TOKENS,
        )
    )


def fit_quality_model(documents: DataFrame, data_dir: str) -> list[float]:
    """Fit the log ratios of trusted documents to all documents, using the labels table in ``data_dir``."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_log_ratios(documents, select_trusted_documents(documents, labels))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality filter."""
    documents = read_documents(spark, data_dir)
    return evaluate_quality(documents, fit_quality_model(documents, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching site rule; without one, allow it unless it is blocklisted."""
    rules = [
        *site_rules(SITES),
        *(UrlRule("block", glob) for glob in BLOCKED_URL_GLOBS),
    ]
    evaluated_pages = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules
    )
    return evaluated_pages.select("page_id", "host", "path", "rule", "verdict", "glob")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on an 80% split of the documents."""
    documents = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_language_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), n_words=3, min_percent=90
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, with a digest of the normalised text."""
    documents = read_documents(spark, data_dir).withColumn(
        "text_sha256", sha2(normalised_text(), 256)
    )
    return mark_exact_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def _format_spans(spans: Column) -> Column:
    def format_spans_of_kind(kind: str) -> Column:
        matching_spans = F.filter(spans, lambda span: span["kind"] == kind)
        return transform(
            matching_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return concat_ws(",", *map(format_spans_of_kind, KINDS))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of those matched by a recogniser."""
    recognised = F.filter("spans", lambda span: span["is_recognised"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(recognised, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(_format_spans(recognised), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )
