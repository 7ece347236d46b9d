"""Boilerplate removal: drop lines that appear on many different sites from every document.

A line's frequency is its number of distinct sites, regardless of repeats within a site. It is first estimated with a
HyperLogLog sketch per line hash. Sketches are merged map-side, so even a very common line shuffles only one row per
task. Exact counts are computed only for lines whose estimate is within the error margin of the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from grandstand.llm.rows import text_key, unpack_row, pack_row
from grandstand.llm.text import (
    WORD_PATTERN,
    has_word,
    bind_once,
    split_lines,
    array_indices,
)
from grandstand.operators.joins import allow_skew_split, broadcast_if_small
from grandstand.sources.workspace import materialize_columns

MIN_SITES = 10
# Lines of three or more words rarely match by chance, so they use a lower site threshold.
LONG_LINE_PATTERN = rf"^(?:\s*+(?>{WORD_PATTERN})){{3}}"
SKETCH_BITS = 10
# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_ERROR_FACTOR = 6


def _hash_lines(documents: DataFrame, site_col: str) -> DataFrame:
    text_bytes = octet_length("text").alias("text_bytes")
    texts = documents.select(
        "text", text_key(), xxhash64(site_col).alias("site"), text_bytes
    )
    lines = texts.select(
        "*", posexplode(split_lines(col("text"))).alias("position", "line")
    ).drop("text")
    line_features = {
        "line_hash": xxhash64(btrim("line", lit(" \t\r"))),
        "line_bytes": octet_length("line"),
        "is_long": col("line").rlike(LONG_LINE_PATTERN),
    }
    return lines.filter(has_word(col("line"))).withColumns(line_features).drop("line")


def _semi_join_lines(lines: DataFrame, target_lines: DataFrame) -> DataFrame:
    hashes = target_lines.select("line_hash")
    return lines.join(
        broadcast_if_small(hashes, hashes.count()), "line_hash", "left_semi"
    )


def _find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    threshold = when(
        col("is_long"), min(min_sites, max(2, math.ceil(min_sites / 2)))
    ).otherwise(min_sites)
    margin = 1 + SKETCH_ERROR_FACTOR * 1.04 / math.sqrt(2**sketch_bits) * threshold
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    keys = ["line_hash", "is_long"]
    candidates = materialize_columns(
        lines.groupBy(keys)
        .agg(estimate.alias("n_sites"))
        .filter(col("n_sites") >= threshold - margin)
    )
    is_confident = col("n_sites") > threshold + margin
    exact_counts = (
        _semi_join_lines(lines, candidates.filter(~is_confident))
        .groupBy(keys)
        .agg(count_distinct("site").alias("n_sites"))
    )
    verified_lines = exact_counts.filter(col("n_sites") >= threshold).withColumn(
        "is_exact", lit(True)
    )
    confident_lines = candidates.filter(is_confident).withColumn("is_exact", lit(False))
    return materialize_columns(
        confident_lines.unionByName(verified_lines).drop("is_long")
    )


def _exclude_originals(frequent_lines: DataFrame) -> DataFrame:
    """Return occurrences of frequent lines, excluding those that qualify a text as an original."""
    first_occurrence = F.min(struct("text_key", "text_bytes", "line_bytes"))
    first_seen = (
        frequent_lines.groupBy("line_hash")
        .agg(first_occurrence.alias("first"))
        .select("line_hash", "first.*")
    )
    is_original = 2 * F.sum("line_bytes").over(Window.partitionBy("text_key")) > col(
        "text_bytes"
    )
    originals = materialize_columns(
        first_seen.withColumn("is_original", is_original)
        .filter("is_original")
        .select("text_key", "line_hash")
    )
    return frequent_lines.join(
        broadcast_if_small(originals, originals.count()), originals.columns, "left_anti"
    )


def find_boilerplate_lines(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return the lines that ``remove_boilerplate`` drops: line_hash, n_sites, and whether that count ``is_exact``."""
    return _find_frequent_lines(
        _hash_lines(documents, site_col), min_sites, sketch_bits
    )


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
    keep_originals: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites, keeping every row and adding ``n_lines_removed``.

    For lines of three or more words the threshold is halved, rounding up, but is never reduced below two.

    A widely copied article is removed from every site unless ``keep_originals`` is set. A text is an original if more
    than half of its bytes are frequent lines that occur in no earlier text, in which case it keeps those lines. Texts
    are ordered by ID, nulls first, with ties broken by text hash.

    Lines are compared by 64-bit hash after trimming spaces, tabs and carriage returns. Lines without words and null or
    empty texts are preserved; a text containing only boilerplate becomes empty. All null sites count as one site.
    Texts are not truncated. Duplicate rows and null or duplicate IDs are processed normally, and empty input produces
    empty output. Other columns pass through; an existing ``n_lines_removed`` is overwritten.
    """
    lines = materialize_columns(_hash_lines(documents, site_col))
    frequent_lines = _semi_join_lines(
        lines, _find_frequent_lines(lines, min_sites, sketch_bits)
    )
    lines_to_remove = (
        _exclude_originals(frequent_lines) if keep_originals else frequent_lines
    )
    positions_to_remove = lines_to_remove.groupBy("text_key").agg(
        collect_set("position").alias("cut")
    )

    def rebuild_text(all_lines: Column) -> Column:
        remaining_positions = array_except(array_indices(all_lines), "cut")
        return concat_ws(
            "\n", transform(remaining_positions, lambda position: all_lines[position])
        )

    text = col("row.text")
    return unpack_row(
        documents.select(text_key(), pack_row()).join(
            allow_skew_split(positions_to_remove), "text_key", "left"
        ),
        text=when(col("cut").isNull(), text).otherwise(
            bind_once(split_lines(text), rebuild_text)
        ),
        n_lines_removed=coalesce(array_size("cut"), lit(0)).cast("long"),
    )
