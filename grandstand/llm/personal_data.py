"""Personal data (PII) detection using format recognisers and bootstrapped context patterns.

Recognisers with strict formats and checksums provide the seed entities. The words around each seed become context
patterns, such as "mobile: _". Patterns and the identifier-like strings they match form a bipartite graph that is
scored iteratively: a pattern's confidence derives from its instances, and an instance's from its best pattern. Trusted
patterns thus discover identifiers that no recogniser covers, which in turn yield more patterns (Agichtein and
Gravano 2000, "Snowball"). Texts are scanned once; only mentions and their context words are shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    forall,
    get,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from grandstand.llm.text import (
    bind_once,
    extract_matches,
    array_indices,
    text_or_empty,
    extract_words,
)
from grandstand.operators.joins import broadcast_if_small
from grandstand.sources.workspace import materialize_columns

log = logging.getLogger(__name__)

CONTEXT_CHARS = 64


@dataclass(frozen=True)
class Recogniser:
    """A regex and match validator for one kind of personal data."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = Column.isNotNull


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    reversed_digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    weighted = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    luhn_sum = aggregate(
        weighted, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
    )
    return length(_extract_digits(value)).between(13, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# Possessive quantifiers and matching only from the start of a run ensure linear time and bounded stack use on any text.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Recogniser("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    Recogniser("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Recogniser("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
KINDS = tuple(recogniser.kind for recogniser in RECOGNISERS)

# Candidate identifiers: digit groups, or alphanumeric tokens (inner punctuation allowed) that contain a digit or @.
_DIGIT_GROUPS_PATTERN = (
    r"(?<![\p{L}0-9])[+(]?[0-9]++(?:[\x20().-]{1,2}[0-9]++(?![\p{L}@_]))++"
)
_COMPOUND_TOKEN_PATTERN = r"(?<![\p{L}0-9._%+@/-])(?=[\p{L}._%+/-]*+[0-9@])[+@]?[\p{L}0-9]++(?:[._%+@/-]++[\p{L}0-9]++)*+"
_CANDIDATE_RECOGNISER = Recogniser(
    "candidate",
    f"{_DIGIT_GROUPS_PATTERN}|{_COMPOUND_TOKEN_PATTERN}",
    lambda value: length(value) >= 6,
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Confidence and convergence settings for pattern bootstrapping.

    A pattern's confidence for a kind is the summed confidence of its instances of that kind, divided by the sum of its
    total distinct instance count and ``prior_misses``. With the defaults, a pattern needs six seeds to be trusted.

    Iteration stops when a pass adds no value, changes no kind and raises no confidence by more than ``tolerance``.
    Convergence is guaranteed because confidences are non-decreasing and bounded by 1. A warning is logged if
    ``max_passes`` is reached first.
    """

    min_confidence: float = 0.7
    prior_misses: float = 2.5
    max_passes: int | None = None
    tolerance: float = 1e-6


def _find_valid_matches(text: Column, recogniser: Recogniser) -> Column:
    """Return the recogniser's valid matches in a text, with their surrounding context.

    Positions are delta-encoded: ``advance`` is the distance from the end of the previous valid match to this one's end.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(i: Column, prev_index: Column) -> Column:
            index_range = sequence(coalesce(prev_index + 1, lit(0)), i)
            advance = aggregate(
                index_range,
                lit(0),
                lambda acc, j: acc + length(gaps[j]) + length(values[j]),
            )
            return struct(
                lit(recogniser.kind).alias("kind"),
                i.alias("number"),
                advance.alias("advance"),
                values[i].alias("value"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        valid_indices = F.filter(
            array_indices(values), lambda i: recogniser.is_valid(values[i])
        )
        return bind_once(
            valid_indices,
            lambda valid: transform(
                valid, lambda i, rank: build_match(i, get(valid, rank - 1))
            ),
        )

    return bind_once(
        extract_matches(text, recogniser.pattern),
        lambda values: bind_once(
            split(text, recogniser.pattern), lambda gaps: build_matches(values, gaps)
        ),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns: the previous word, the previous two words, and one word on each side."""
    left, right = (
        extract_words(regexp_replace(lower(side), "[0-9]+", "0"))
        for side in (before, after)
    )
    second_last = try_element_at(left, lit(-2))
    last = try_element_at(left, lit(-1))
    following = get(right, 0)
    slot, space = lit(" _"), lit(" ")
    return array_compact(
        array(
            concat(last, slot),
            concat(second_last, space, last, slot),
            concat(last, slot, space, following),
        )
    )


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return recognised matches and the candidates that do not overlap them, with offsets and context patterns."""
    kind_window = Window.partitionBy("row_id", "kind").orderBy("number")
    with_offsets = (
        scanned.select("row_id", inline("matches"))
        .repartition("row_id")
        .withColumn("end", F.sum("advance").over(kind_window))
        .withColumn("start", col("end") - length("value"))
    )
    is_recognised = col("kind") != _CANDIDATE_RECOGNISER.kind
    doc_window = Window.partitionBy("row_id")
    last_end = F.max(when(is_recognised, col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(when(is_recognised, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = ((last_end > col("start")) | (next_start < col("end"))).eqNullSafe(True)
    patterns = _context_patterns(col("before"), col("after")).alias("patterns")
    mentions = with_offsets.withColumn("stays", is_recognised | ~overlaps).filter(
        "stays"
    )
    return mentions.select("row_id", "kind", "start", "end", "value", patterns)


def _select_best_kind(scored: DataFrame, key: str) -> DataFrame:
    return (
        scored.groupBy(key)
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select(key, "best.*")
    )


def _has_converged(previous: DataFrame, current: DataFrame, tolerance: float) -> bool:
    joined = current.join(
        previous.withColumnRenamed("confidence", "earlier"), ["value", "kind"], "left"
    )
    delta = col("confidence") - col("earlier")
    return joined.filter(delta.isNull() | (delta > tolerance)).isEmpty()


def bootstrap_instances(
    graph: DataFrame,
    seeds: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Propagate confidence from ``seeds`` (value, kind) over the distinct edges of ``graph`` (pattern, value).

    Returns value, confidence and kind for the seeds and every instance matched by a trusted pattern. Ties between
    kinds resolve to the last in alphabetical order.
    """
    instance_counts = graph.groupBy("pattern").agg(F.count("*").alias("n_instances"))
    instances = materialize_columns(
        _select_best_kind(seeds.withColumn("confidence", lit(1.0)), "value")
    )
    for _ in islice(count(), settings.max_passes):
        support = (
            graph.join(instances, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("support"))
        )
        confidence = F.round(
            col("support") / (col("n_instances") + settings.prior_misses), 9
        )
        scored = support.join(instance_counts, "pattern").select(
            "pattern", "kind", confidence.alias("confidence")
        )
        trusted = materialize_columns(
            scored.filter(col("confidence") >= settings.min_confidence)
        )
        matched = graph.join(
            broadcast_if_small(trusted, trusted.count()), "pattern"
        ).drop("pattern")
        previous = instances
        instances = materialize_columns(
            _select_best_kind(instances.unionByName(matched), "value")
        )
        if _has_converged(previous, instances, settings.tolerance):
            return instances
    log.warning(
        "Confidences have not settled after %d passes; identifiers may be missing.",
        settings.max_passes,
    )
    return instances


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return one row per input row with doc_id and its personal data ``spans``, sorted by start offset.

    A span has start and end (in code points, end exclusive), kind, value, confidence and ``is_recognised``, which marks
    recogniser matches. Each recogniser finds its leftmost non-overlapping matches and drops the invalid ones. Spans
    from different recognisers may overlap, but discovered spans never overlap another span. ``seeds`` (value, kind)
    can supply additional known identifiers, including new kinds.

    A null or empty text has no spans, and texts are never truncated. An identifier counts once towards a pattern,
    however often the pair occurs. Duplicate rows and null ids are processed normally, other columns are ignored, and
    empty input yields empty output.
    """
    all_matches = bind_once(
        text_or_empty(),
        lambda text: concat(
            *(
                _find_valid_matches(text, r)
                for r in (*RECOGNISERS, _CANDIDATE_RECOGNISER)
            )
        ),
    )
    # Cheap pre-filter: every format requires a digit or @, so texts with neither can be skipped.
    matches = when(col("text").rlike("[0-9@]"), all_matches)
    scanned = materialize_columns(
        documents.select(
            "doc_id",
            monotonically_increasing_id().alias("row_id"),
            matches.alias("matches"),
        )
    )
    mentions = materialize_columns(_extract_mentions(scanned))
    recognised = mentions.filter(col("kind") != _CANDIDATE_RECOGNISER.kind)
    all_seeds = recognised.select("value", "kind")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("value", "kind").dropna())
    graph = materialize_columns(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    )
    candidates = mentions.filter(col("kind") == _CANDIDATE_RECOGNISER.kind).drop("kind")
    discovered = candidates.join(
        bootstrap_instances(graph, all_seeds, settings), "value"
    )

    span = struct("start", "end", "kind", "value", "confidence", "is_recognised")
    spans = (
        recognised.withColumns({"confidence": lit(1.0), "is_recognised": lit(True)})
        .unionByName(discovered.withColumn("is_recognised", lit(False)))
        .groupBy("row_id")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    return scanned.join(spans, "row_id", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )
