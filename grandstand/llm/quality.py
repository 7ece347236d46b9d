"""Quality filtering using text heuristics and a likelihood ratio between trusted text and the raw corpus.

Word unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
fitted on trusted documents and another on the whole corpus (Xie et al. 2023, "Data Selection for Language Models via
Importance Resampling"). A document's score is its mean log-likelihood ratio per n-gram. Only bucket counts are
shuffled; documents are scored map-side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from grandstand.llm.text import (
    collection_literal,
    has_word,
    bind_once,
    split_lines,
    text_or_empty,
    drop_first,
    extract_words,
)

N_BUCKETS = 1 << 16
SYMBOL_PATTERN = r"[#*$%&|<>]+"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    ``min_score`` is slightly negative because good documents score around zero in a clean corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.1


def select_trusted_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int = 100_000
) -> DataFrame:
    """Select documents labelled as good and not as toxic, limited to the ``max_documents`` lowest id hashes."""
    eligible_ids = (
        labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
        .select("doc_id")
        .distinct()
    )
    sampled_ids = eligible_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    return documents.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )


def _word_hashes(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _ngram_hashes(hashes: Column) -> Column:
    return concat(
        hashes,
        transform(drop_first(hashes, 1), lambda last, i: xxhash64(hashes[i], last)),
    )


def fit_log_ratios(
    raw: DataFrame,
    trusted: DataFrame,
    n_buckets: int = N_BUCKETS,
    smoothing: float = 10.0,
) -> list[float]:
    """Return the log ratio of each bucket's probability in ``trusted`` to its probability in ``raw``.

    Raw counts are scaled to the trusted total before ``smoothing`` is added to both. If either input has no words,
    all log ratios are 0.
    """
    texts = raw.select("text", lit(0).alias("is_trusted")).union(
        trusted.select("text", lit(1))
    )
    ngrams = explode(
        bind_once(_word_hashes(extract_words(text_or_empty())), _ngram_hashes)
    )
    bucket_counts = (
        texts.select("is_trusted", ngrams.alias("ngram"))
        .groupBy("is_trusted", pmod("ngram", lit(n_buckets)))
        .count()
    )
    raw_counts, trusted_counts = counts = [0] * n_buckets, [0] * n_buckets
    for is_trusted, bucket, count in bucket_counts.collect():
        counts[is_trusted][bucket] = count
    if not any(raw_counts):
        return [0.0] * n_buckets
    scale = sum(trusted_counts) / sum(raw_counts)
    return [
        math.log((n_trusted + smoothing) / (scale * n_raw + smoothing))
        for n_raw, n_trusted in zip(raw_counts, trusted_counts)
    ]


def _score(hashes: Column, log_ratios: Sequence[float]) -> Column:
    ratio_lookup = collection_literal(
        [round(ratio, 4) for ratio in log_ratios], "array<double>"
    )
    total = aggregate(
        _ngram_hashes(hashes),
        lit(0.0),
        lambda acc, ngram: acc
        + ratio_lookup[pmod(ngram, lit(len(log_ratios))).cast("int")],
    )
    return total / greatest(2 * size(hashes) - 1, lit(1))


def _count_repeated_words(hashes: Column) -> Column:
    trigrams = transform(
        drop_first(hashes, REPEAT_WINDOW - 1),
        lambda last, i: struct(
            xxhash64(hashes[i], hashes[i + 1], last).alias("hash"), i.alias("start")
        ),
    )

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (trigram["hash"] == get(sorted_trigrams, i - 1)["hash"]) | (
                trigram["hash"] == get(sorted_trigrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_trigrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0).cast("long"), lambda acc, n: acc + n)

    return bind_once(
        bind_once(sort_array(trigrams), find_duplicate_starts), count_covered_words
    )


def _apply_quality_rules(
    words: Column, log_ratios: Sequence[float], rules: QualityRules
) -> Column:
    def compute_metrics(hashes: Column) -> Column:
        return struct(
            size(hashes).cast("long").alias("n_words"),
            _count_repeated_words(hashes).alias("n_repeat_words"),
            _score(hashes, log_ratios).alias("score"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        n_words, n_repeat_words, score = (
            metrics[name] for name in ("n_words", "n_repeat_words", "score")
        )
        failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (score >= rules.min_score)
        )

    return bind_once(bind_once(_word_hashes(words), compute_metrics), apply_thresholds)


def evaluate_quality(
    documents: DataFrame,
    log_ratios: Sequence[float],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return one row per input row with doc_id, text quality metrics and pass/fail flags.

    ``word_chars`` counts characters in words, ``n_symbols`` characters in ``#*$%&|<>``, ``n_dup_lines`` lines that
    contain a word and duplicate an earlier line, and ``n_repeat_words`` words covered by a trigram that occurs more
    than once. ``base_failed`` flags texts that are too short or too repetitive; ``kept`` flags the remaining texts
    whose ``score`` is at least ``rules.min_score`` (inclusive).

    A null or empty text has no words, scores 0 and fails. Texts are never truncated. Duplicate rows and null ids are
    processed normally, other columns are ignored, and empty input yields empty output.
    """
    text = text_or_empty()

    def evaluate_words(words: Column) -> Column:
        word_chars = length(concat_ws("", words)).cast("long")
        return struct(
            word_chars.alias("word_chars"),
            _apply_quality_rules(words, log_ratios, rules).alias("verdict"),
        )

    n_dup_lines = bind_once(
        F.filter(split_lines(text), has_word),
        lambda lines: size(lines) - size(array_distinct(lines)),
    )
    metrics = documents.select(
        "doc_id",
        (octet_length(text) - octet_length(regexp_replace(text, SYMBOL_PATTERN, "")))
        .cast("long")
        .alias("n_symbols"),
        n_dup_lines.cast("long").alias("n_dup_lines"),
        inline(transform(array(extract_words(text)), evaluate_words)),
    )
    return metrics.select(
        "doc_id",
        "verdict.n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "verdict.n_repeat_words",
        "verdict.base_failed",
        "verdict.kept",
        "verdict.score",
    )


def filter_by_quality(
    documents: DataFrame,
    log_ratios: Sequence[float],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` flags as ``kept``, preserving all input columns."""
    return documents.filter(
        _apply_quality_rules(extract_words(text_or_empty()), log_ratios, rules)["kept"]
    )
