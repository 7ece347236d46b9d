"""An exact Jaccard self-join on word shingles that returns similar documents as pairs or groups.

With every set ordered from rare to frequent, two similar sets share a shingle within a short prefix of each. Documents
are joined on those prefix shingles, and a candidate pair must pass length, positional and suffix filters before it is
verified once (Xiao et al. 2008, "Efficient Similarity Joins for Near Duplicate Detection").

A large group of near duplicates has too many pairs to enumerate, and pairs within a group do not affect the result.
When computing groups, a pivot document for each prefix shingle is therefore first compared with the others that share
it, which clusters such a group in linear time. The full join then covers every remaining cross-group pair, so no match
is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from grandstand.llm.arrays import hash_rows, lengths_to_offsets, indices_within_runs
from grandstand.llm.components import connected_components
from grandstand.llm.rows import unpack_row, pack_row
from grandstand.llm.shingles import profile_sets, shared_token_sets
from grandstand.llm.text import text_or_empty
from grandstand.operators.joins import allow_skew_split
from grandstand.operators.reshape import with_expensive_column
from grandstand.sources.tables import create_empty_df
from grandstand.sources.workspace import materialize_columns

# The suffix filter hashes shingles into buckets, 64 for each of these columns.
PARITY_COLUMNS = tuple(f"parity_{word}" for word in range(4))
# More pivots are tried while the full join would examine more than this many pairs per posting.
PAIRS_PER_POSTING = 8
# The full join splits a shingle's postings into blocks of about this size and distributes the block pairs across tasks.
BLOCK_POSTINGS = 500
SETS_PER_BATCH = 1000
COMPONENT_SCHEMA = "node long, component long"


def _prefix_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per document and prefix token, with the count and per-bucket parity of the tokens after it."""

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            source[i : i + SETS_PER_BATCH]
            for source in batches
            for i in range(0, len(source), SETS_PER_BATCH)
        ):
            tokens = batch["tokens"].flatten().to_numpy()
            n_shared = batch["tokens"].value_lengths().to_numpy()
            sizes = batch["n_shingles"].to_numpy()
            offsets = lengths_to_offsets(n_shared)
            min_overlap = -(-min_percent * sizes // 100)
            n_prefix = np.maximum(n_shared - min_overlap + 1, 0)
            rows = np.repeat(np.arange(len(batch)), n_prefix)
            pos = offsets[rows] + indices_within_runs(n_prefix)
            last_pos = offsets[rows + 1] - 1
            doc_ids = batch["doc_id"].take(rows)
            columns = {
                "token": tokens[pos],
                "doc_id": doc_ids,
                "size": sizes[rows],
                "rest": last_pos - pos,
            }
            word, bit = np.divmod(
                hash_rows([tokens.view(np.uint64)])
                % np.uint64(64 * len(PARITY_COLUMNS)),
                np.uint64(64),
            )
            for index, name in enumerate(PARITY_COLUMNS):
                running_parity = np.bitwise_xor.accumulate(
                    (word == index).astype(np.uint64) << bit
                ).view(np.int64)
                columns[name] = running_parity[last_pos] ^ running_parity[pos]
            yield pa.record_batch(columns)

    schema = ", ".join(
        f"{name} long" for name in ("token", "doc_id", "size", "rest", *PARITY_COLUMNS)
    )
    return sets.mapInArrow(build_postings, schema)


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, min_percent: int
) -> Column:
    return 100 * overlap >= min_percent * (total_size - overlap)


def _join_candidate_pairs(
    left: DataFrame, right: DataFrame, join_keys: list[str], min_percent: int
) -> DataFrame:
    """Join postings to find cross-group document pairs that pass the length, positional and suffix filters.

    The bounds assume that the pair shares no rarer token. They hold for its rarest shared token, which is sufficient.
    """

    def pair_cols(name: str) -> tuple[Column, Column]:
        return col(f"x.{name}"), col(f"y.{name}")

    # A bucket in which the suffixes differ in parity must contain a token that only one of them has.
    min_difference = sum(
        bit_count(x.bitwiseXOR(y)) for x, y in map(pair_cols, PARITY_COLUMNS)
    )
    length_bound = least(*pair_cols("size"))
    position_bound = 1 + least(*pair_cols("rest"))
    suffix_bound = 1 + shiftright(sum(pair_cols("rest")) - min_difference, 1)
    is_candidate = _meets_jaccard_threshold(
        least(length_bound, position_bound, suffix_bound),
        sum(pair_cols("size")),
        min_percent,
    )
    pairs = (
        left.alias("x")
        .join(right.alias("y"), join_keys)
        .filter((col("x.group") != col("y.group")) & is_candidate)
    )
    return pairs.select(
        least(*pair_cols("doc_id")).alias("first"),
        greatest(*pair_cols("doc_id")).alias("second"),
    ).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    for side in ("first", "second"):
        pairs = pairs.join(sets.toDF(side, f"{side}_size", f"{side}_tokens"), side)
    overlap = size(array_intersect("first_tokens", "second_tokens")).cast("long")
    total_size = col("first_size") + col("second_size")
    matches = with_expensive_column(pairs, "overlap", overlap).filter(
        _meets_jaccard_threshold(col("overlap"), total_size, min_percent)
    )
    return matches.select(
        "first",
        "second",
        (col("overlap") / (total_size - col("overlap"))).alias("similarity"),
    )


def _cross_group_postings(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the postings of tokens that occur in more than one group.

    Adds each posting's ``group``, an ``is_outside`` flag for postings outside the token's largest group of two or more,
    and the token's posting counts ``n_all`` and ``n_outside``.
    """
    grouped = postings.join(
        groups.toDF("doc_id", "group"), "doc_id", "left"
    ).withColumn("group", coalesce("group", "doc_id"))
    largest_group = F.max(when(col("count") > 1, struct("count", "group")))
    token_stats = (
        grouped.groupBy("token", "group")
        .count()
        .groupBy("token")
        .agg(
            count("*").alias("n_groups"),
            F.sum("count").alias("n_all"),
            largest_group.alias("largest"),
        )
        .filter(col("n_groups") > 1)
    )
    return grouped.join(allow_skew_split(token_stats), "token").select(
        *postings.columns,
        "group",
        (~col("group").eqNullSafe(col("largest.group"))).alias("is_outside"),
        "n_all",
        (col("n_all") - coalesce("largest.count", lit(0))).alias("n_outside"),
    )


def _select_pivot_postings(postings: DataFrame) -> DataFrame:
    """Select each token's pivot: the ``is_outside`` posting whose document has the fewest rarer shingles."""
    posting = struct(
        (col("size") - col("rest")).alias("n_rarer"),
        "doc_id",
        "size",
        "rest",
        "group",
        *PARITY_COLUMNS,
    )
    return (
        postings.filter("is_outside")
        .groupBy("token")
        .agg(F.min(posting).alias("first"))
        .select("token", "first.*")
    )


def _all_candidate_pairs(postings: DataFrame, min_percent: int) -> DataFrame:
    """Find candidates by joining every ``is_outside`` posting with all postings of its token, block by block."""

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("doc_id"), ceil(col(count_col) / BLOCK_POSTINGS))

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(count_col) / BLOCK_POSTINGS) - 1))

    outside = postings.filter("is_outside")
    left = outside.withColumn("row", assign_block("n_outside")).withColumn(
        "column", explode_blocks("n_all")
    )
    right = postings.withColumn("row", explode_blocks("n_outside")).withColumn(
        "column", assign_block("n_all")
    )
    return _join_candidate_pairs(left, right, ["token", "row", "column"], min_percent)


def _find_set_components(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the connected components of the similarity graph over distinct sets."""
    spark = sets.sparkSession
    groups, seen_pairs = create_empty_df(spark, COMPONENT_SCHEMA), create_empty_df(
        spark, "first long, second long"
    )

    def verify_and_merge(candidates: DataFrame) -> None:
        nonlocal groups, seen_pairs
        pairs = materialize_columns(
            candidates.join(seen_pairs, ["first", "second"], "left_anti")
        )
        seen_pairs = seen_pairs.union(pairs)
        edges = materialize_columns(
            _verified(pairs, sets, min_percent).drop("similarity")
        )
        if not edges.isEmpty():
            groups = materialize_columns(connected_components(groups.union(edges)))

    postings, prev_n_pairs = (
        materialize_columns(_prefix_postings(sets, min_percent)),
        None,
    )
    while True:
        cross_group = materialize_columns(_cross_group_postings(postings, groups))
        n_postings, n_pairs = cross_group.agg(
            count("*"), F.sum(col("n_outside").cast("double"))
        ).first()
        if not n_postings:
            return groups
        # Always run the first pivot pass: in a large corpus, even a huge group barely affects mean pairs per posting.
        if (
            prev_n_pairs
            and not PAIRS_PER_POSTING * n_postings < n_pairs <= prev_n_pairs / 2
        ):
            verify_and_merge(_all_candidate_pairs(cross_group, min_percent))
            return groups
        pivots = materialize_columns(_select_pivot_postings(cross_group))
        verify_and_merge(
            _join_candidate_pairs(pivots, cross_group, ["token"], min_percent)
        )
        postings = cross_group.select(postings.columns).join(
            pivots, ["token", "doc_id"], "left_anti"
        )
        prev_n_pairs = n_pairs


def _deduplicate_sets(
    documents: DataFrame, n_words: int, min_percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set size, each document's representative ``node``, and the sets of nodes that could match."""
    if n_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be above 0 and at most 100 percent."
        )
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    profiles, frequent_shingles = profile_sets(texts, n_words)

    # Among documents with identical sets, only the one with the smallest id takes part in the join.
    valid_profiles = (
        profiles.distinct()
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_sets"),
            F.min("n_shingles").alias("n_shingles"),
            F.min("digest").alias("digest"),
        )
        .filter("doc_id is not null and n_sets = 1 and n_shingles > 0")
    )
    nodes = valid_profiles.groupBy("digest").agg(F.min("doc_id").alias("node"))
    members = materialize_columns(
        valid_profiles.join(allow_skew_split(nodes), "digest").select(
            "doc_id", "n_shingles", "node"
        )
    )

    n_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    sets = shared_token_sets(
        texts,
        members.filter("doc_id = node"),
        frequent_shingles,
        n_shingles,
        n_words,
        min_percent,
    )
    return profiles, members, sets


def find_similar_pairs(
    documents: DataFrame, n_words: int = 5, min_percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return matches between distinct sets as (first, second, similarity), and set membership as (doc_id, set_id).

    A set is identified by its smallest document id, so documents with identical sets are not expanded into pairs. Sets,
    matching and edge cases follow ``find_near_duplicate_groups``; rows that it excludes from matching have no set here.
    """
    _, members, sets = _deduplicate_sets(documents, n_words, min_percent)
    postings = materialize_columns(_prefix_postings(sets, min_percent))
    cross_group = materialize_columns(
        _cross_group_postings(
            postings, create_empty_df(documents.sparkSession, COMPONENT_SCHEMA)
        )
    )
    matches = _verified(
        _all_candidate_pairs(cross_group, min_percent), sets, min_percent
    )
    return matches, members.select("doc_id", col("node").alias("set_id"))


def find_near_duplicate_groups(
    documents: DataFrame, n_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return doc_id, n_shingles and ``component_id`` (the smallest id in the connected component) for each input row.

    A document's set holds its distinct ``n_words``-word shingles, with A-Z lowercased, as 64-bit hashes; a shorter text
    forms a single shingle. Two documents match if their Jaccard similarity is greater than or equal to ``min_percent``.

    A null or empty text has an empty set and matches nothing. Texts are never truncated. Repeated rows get the same
    result. An id that is null or maps to multiple different sets is invalid: its rows match nothing and keep that id
    as their component. Other columns are ignored, and empty input produces empty output.
    """
    profiles, members, sets = _deduplicate_sets(documents, n_words, min_percent)
    grouped = members.drop("n_shingles").join(
        _find_set_components(sets, min_percent), "node", "left"
    )
    component_id = coalesce("component", "node", "doc_id").alias("component_id")
    return profiles.join(grouped, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    documents: DataFrame, n_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one row with the smallest id per group from ``find_near_duplicate_groups``, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, n_words, min_percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    representatives = documents.select("doc_id", pack_row()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    dedup_window = Window.partitionBy("doc_id", xxhash64("row.text")).orderBy("doc_id")
    return unpack_row(
        representatives.withColumn("repeat", row_number().over(dedup_window)).filter(
            "repeat = 1"
        )
    )
