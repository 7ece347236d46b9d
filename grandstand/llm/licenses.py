"""License detection using a positional inverted index of rare words.

A notice's anchors are its rarest words in the corpus (highest IDF). The index maps each anchor to the notices that
contain it and its offsets in them. Each anchor found in a file votes for the implied start position of its notice.
Agreeing votes form a candidate match, which is accepted if the notice's key phrases also occur there. Votes are
pruned when a file lacks any of the notice's key phrases, so even very common anchors are cheap. Texts are never
shuffled: only anchor and phrase positions are retained after the scan.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from grandstand.llm.license_notices import LICENSE_NAMES, NOTICES, LicenseNotice
from grandstand.llm.text import (
    collection_literal,
    bind_once,
    lower_ascii,
    extract_matches,
    array_indices,
    text_or_empty,
)
from grandstand.sources.workspace import materialize_columns

# Matches runs of letters, digits and non-ASCII characters in lowercased text.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())


def _normalise_phrase(phrase: str) -> str:
    return " ".join(_tokenize(phrase))


def _file_words() -> Column:
    return extract_matches(lower_ascii(text_or_empty()), LICENSE_WORD_PATTERN)


def inverse_document_frequencies(
    documents: DataFrame, vocabulary: Iterable[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents. Values are at least 1."""
    vocabulary = sorted(set(vocabulary))
    matched_words = array_distinct(
        F.filter(_file_words(), lambda word: word.isin(vocabulary))
    )
    # Append an empty-string sentinel to every document to get the total document count.
    words = documents.select(explode(array_append(matched_words, "")).alias("word"))
    doc_freqs = dict(words.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_anchor_index(
    notices: Sequence[LicenseNotice], idf: Mapping[str, float], n_anchors: int
) -> dict[str, list[dict]]:
    """Build a postings list per anchor word. ``share`` is the anchor's weight, normalized within its notice.

    Weights are IDFs, capped at the lowest IDF among the rarer half of the anchors (at least three). Without the cap,
    a word absent from the corpus, whose IDF grows with corpus size, would outweigh the words that do occur.
    """
    postings: dict[str, list[dict]] = {}
    for i, notice in enumerate(notices):
        anchors = sorted(
            enumerate(_tokenize(notice.text)), key=lambda anchor: -idf[anchor[1]]
        )[:n_anchors]
        idf_cap = min(
            (idf[word] for _, word in anchors[: max(3, len(anchors) // 2 + 1)]),
            default=0,
        )
        weights = [min(idf[word], idf_cap) for _, word in anchors]
        for (offset, word), weight in zip(anchors, weights):
            postings.setdefault(word, []).append(
                {"notice": i, "offset": offset, "share": weight / sum(weights)}
            )
    return postings


def _locate_phrases_and_anchors(
    words: Column,
    anchors: Sequence[str],
    names: Iterable[str],
    notices: Sequence[LicenseNotice],
) -> Column:
    """Return a struct with a file's word count and the positions of its phrases and anchors.

    A notice is ``possible`` if the file contains all its key phrases. Anchors are skipped if no notice is possible.
    """
    key_phrases = [
        [_normalise_phrase(phrase) for phrase in notice.key_phrases]
        for notice in notices
    ]
    by_first_word: dict[str, list[list[str]]] = {}
    for phrase in sorted(set(names).union(*key_phrases)):
        by_first_word.setdefault(phrase.split()[0], []).append(phrase.split())
    phrase_lookup = collection_literal(
        by_first_word, "map<string, array<array<string>>>"
    )

    def find_positions(terms: Iterable[str]) -> Column:
        return F.filter(array_indices(words), lambda i: words[i].isin(list(terms)))

    def find_phrases_at(position: Column) -> Column:
        def is_match(seq: Column) -> Column:
            return transform(seq, lambda _, i: get(words, position + i)) == seq

        hits = F.filter(phrase_lookup[words[position]], is_match)
        return transform(
            hits,
            lambda seq: struct(
                concat_ws(" ", seq).alias("phrase"), position.alias("start")
            ),
        )

    def build_features(phrase_hits: Column) -> Column:
        required = collection_literal(key_phrases, "array<array<string>>")
        possible = transform(
            required,
            lambda phrases: size(array_except(phrases, phrase_hits["phrase"])) == 0,
        )
        anchor_hits = transform(
            find_positions(anchors),
            lambda i: struct(words[i].alias("word"), i.alias("position")),
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            phrase_hits.alias("places"),
            possible.alias("possible"),
            when(array_contains(possible, True), anchor_hits).alias("anchors"),
        )

    return bind_once(
        flatten(transform(find_positions(by_first_word), find_phrases_at)),
        build_features,
    )


def _estimate_notice_start(anchor_votes: Column) -> Column:
    """Pick each anchor's vote closest to the mode of all start positions, and return the earliest.

    This prevents another occurrence of an anchor word near the notice from shifting the start.
    """

    def min_by(starts: Column, key: Callable[[Column], Column]) -> Column:
        return array_min(
            transform(starts, lambda start: struct(key(start), start.alias("start")))
        )["start"]

    def get_earliest_start(mode: Column) -> Column:
        return array_min(
            transform(
                anchor_votes,
                lambda starts: min_by(starts, lambda start: F.abs(start - mode)),
            )
        )

    votes = flatten(anchor_votes)
    return bind_once(
        min_by(votes, lambda start: size(array_remove(votes, start))),
        get_earliest_start,
    )


def _find_candidate_matches(
    files: DataFrame, index: Mapping[str, list[dict]], min_score: float, slack: int
) -> DataFrame:
    """Find positions where enough of a notice's anchors occur at their expected offsets to reach ``min_score``."""
    postings = collection_literal(
        index, "map<string, array<struct<notice: int, offset: int, share: double>>>"
    )
    votes = (
        files.select("file_id", "possible", inline("anchors"))
        .select("file_id", "possible", "position", inline(postings[col("word")]))
        .filter(col("possible")[col("notice")])
        .withColumn("start", col("position") - col("offset"))
    )
    # Bands overlap by half, so start positions at most `slack` apart always share a band.
    band = floor(col("start") / slack)
    return (
        votes.withColumn("band", explode(array(band, band - 1)))
        .groupBy("file_id", "notice", "band", "offset")
        .agg(F.max("share").alias("share"), collect_set("start").alias("starts"))
        .groupBy("file_id", "notice", "band")
        .agg(
            F.round(F.sum("share"), 9).alias("score"),
            _estimate_notice_start(collect_list("starts")).alias("start"),
        )
        .filter(col("score") >= min_score)
    )


def _verified(
    candidates: DataFrame,
    files: DataFrame,
    notices: Sequence[LicenseNotice],
    slack: int,
) -> DataFrame:
    """Keep candidates whose span contains all of the notice's key phrases, and add the notice's label."""
    specs = [
        {
            "label": notice.label,
            "length": len(_tokenize(notice.text)),
            "phrases": [*{*map(_normalise_phrase, notice.key_phrases)}],
        }
        for notice in notices
    ]
    spec = collection_literal(
        specs, "array<struct<label: string, length: int, phrases: array<string>>>"
    )[col("notice")]
    span_start = col("start") - slack
    span_end = col("start") + spec["length"] + 2 * slack
    # Binned range join: each candidate spans at most two bins and joins only with the phrases in those bins.
    bin_size = max((entry["length"] for entry in specs), default=0) + 3 * slack
    phrase_hits = files.select("file_id", inline("places").alias("phrase", "place"))
    return (
        candidates.withColumn("phrase", explode(spec["phrases"]))
        .withColumn(
            "stretch",
            explode(sequence(floor(span_start / bin_size), floor(span_end / bin_size))),
        )
        .join(
            phrase_hits.withColumn("stretch", floor(col("place") / bin_size)),
            ["file_id", "phrase", "stretch"],
        )
        .filter(col("place").between(span_start, span_end))
        .groupBy(*candidates.columns)
        .agg(collect_set("phrase").alias("found"))
        .filter(size("found") == size(spec["phrases"]))
        .withColumn("label", spec["label"])
    )


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
    n_anchors: int = 12,
    min_score: float = 0.6,
    slack: int = 4,
) -> DataFrame:
    """Return one row per input row with doc_id and the licenses detected in its text.

    ``names`` maps phrases to labels. ``n_base`` counts their occurrences, ``first_word`` and ``last_word`` give the
    first and last start positions, and ``base_labels`` lists their labels. ``matches`` holds the best notice match per
    label, as label, start (word offset) and score: the IDF-weighted fraction of anchors aligned within ``slack`` words.
    A match requires ``min_score`` and all key phrases. With three or more anchors, none contributes more than a third.
    ``labels`` is the union of name and notice labels, and ``score`` is the highest match score, or 0 if none match.

    A null or empty text has no words or labels. Texts are not truncated. Ties are broken by earliest position.
    Duplicate rows and null IDs are scanned normally, other columns are ignored, and empty input produces empty
    output.
    """
    labels = {_normalise_phrase(name): label for name, label in names.items()}
    idf = inverse_document_frequencies(
        documents, (word for notice in notices for word in _tokenize(notice.text))
    )
    index = _build_anchor_index(notices, idf, n_anchors)
    features = transform(
        array(_file_words()),
        lambda words: _locate_phrases_and_anchors(
            words, sorted(index), labels, notices
        ),
    )
    files = materialize_columns(
        documents.select("doc_id", inline(features)).withColumn(
            "file_id", monotonically_increasing_id()
        )
    )

    best_match = F.max(struct("score", (-col("start")).alias("earliness"), "start"))
    matches = (
        _verified(
            _find_candidate_matches(files, index, min_score, slack),
            files,
            notices,
            slack,
        )
        .groupBy("file_id", "label")
        .agg(best_match.alias("best"))
        .groupBy("file_id")
        .agg(
            sort_array(collect_list(struct("label", "best.start", "best.score"))).alias(
                "matches"
            )
        )
    )

    name_hits = F.filter("places", lambda hit: hit["phrase"].isin(list(labels)))
    base_labels = transform(
        name_hits,
        lambda hit: collection_literal(labels, "map<string, string>")[hit["phrase"]],
    )
    notice_matches = coalesce("matches", array())
    return files.join(matches, "file_id", "left").select(
        "doc_id",
        "n_words",
        size(name_hits).cast("long").alias("n_base"),
        array_min(name_hits["start"]).cast("long").alias("first_word"),
        array_max(name_hits["start"]).cast("long").alias("last_word"),
        _format_labels(base_labels).alias("base_labels"),
        _format_labels(concat(base_labels, notice_matches["label"])).alias("labels"),
        coalesce(array_max(notice_matches["score"]), lit(0.0)).alias("score"),
        notice_matches.alias("matches"),
    )


def _format_labels(labels: Column) -> Column:
    return concat_ws(",", sort_array(array_distinct(labels)))
