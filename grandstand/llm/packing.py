"""Best-fit bin packing of document pieces into training sequences, in bulk-synchronous steps.

Each step range-sorts the pending pieces together with the gaps (free space) of all sequences by descending size.
Assignment then reduces to bracket matching: a gap is an opening bracket, a piece is a closing one, and each piece
matches the smallest gap that fits it and is not assigned to a higher-ranked piece. A prefix sum gives every bracket's
nesting depth, so all matches are found in parallel and no space is assigned twice. Each gap is then reduced by the
size of its assigned pieces before the next step. Packing takes about ten steps regardless of the number of pieces.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from grandstand.llm.rows import unpack_row, pack_row
from grandstand.llm.sweeps import with_exclusive_prefix_sum
from grandstand.sources.tables import create_empty_df
from grandstand.sources.workspace import materialize_columns


def _min_new_sequences(
    pending_counts: Mapping[int, int], gap_counts: Mapping[int, int], capacity: int
) -> int:
    """Return a lower bound on the number of additional sequences needed, given piece and gap counts by size."""
    min_piece_size = min(pending_counts)
    max_gap_size = max(gap_counts, default=0)
    usable_space = sum(
        size * n for size, n in gap_counts.items() if size >= min_piece_size
    )
    overflow = sum(size * n for size, n in pending_counts.items()) - usable_space
    oversized = {size: n for size, n in pending_counts.items() if size > max_gap_size}
    token_bound = -(
        -max(overflow, sum(size * n for size, n in oversized.items())) // capacity
    )
    return max(
        token_bound, sum(n for size, n in oversized.items() if 2 * size > capacity)
    )


def _step(state: DataFrame, longest: int) -> DataFrame:
    """Run one step, returning unplaced pieces and each gap with its remaining size and assigned pieces (``took``)."""
    size, is_gap = col("size"), col("is_gap")
    # Split gaps that can hold several of the longest pieces, so that short pieces also pack in few steps.
    n_extra = (
        when(is_gap, greatest(floor(size / longest) - 1, lit(0)))
        .otherwise(0)
        .cast("int")
    )
    split_sizes = array_append(
        array_repeat(lit(longest), n_extra), size - n_extra * longest
    )
    depth_delta = when(is_gap, 1).otherwise(-1)
    brackets = state.select(
        "is_gap", "id", explode(split_sizes).alias("size"), depth_delta.alias("step")
    )

    sort_cols = [desc("size"), desc("is_gap"), "id"]
    with_depth = with_exclusive_prefix_sum(brackets, sort_cols, "step", "depth")
    # Within a nesting level, gaps and pieces alternate, with at most one of each per size.
    level_window = Window.partitionBy(col("depth") + is_gap.cast("int")).orderBy(
        *sort_cols
    )
    gap_id = when(is_gap, col("id"))
    matched = with_depth.withColumn(
        "gap_id", coalesce(gap_id, lag(gap_id).over(level_window))
    )

    is_placed = ~is_gap & col("gap_id").isNotNull()
    changes = matched.select(
        col("gap_id").isNotNull().alias("is_gap"),
        coalesce("gap_id", "id").alias("id"),
        when(is_placed, -size).otherwise(size).alias("size"),
        when(is_placed, struct("id", "size")).alias("piece"),
    )
    return changes.groupBy("is_gap", "id").agg(
        F.sum(size).cast("int").alias("size"), collect_list("piece").alias("took")
    )


def _assign_sequence_ids(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a sequence_id to each piece (id, size)."""
    spark = pieces.sparkSession
    state = pieces.select(lit(False).alias("is_gap"), "id", "size")
    assignments = [create_empty_df(spark, "sequence_id long, id long, size int")]
    n_sequences = 0
    while True:
        # Safe to collect: at most two rows for each size up to the capacity.
        size_counts = state.groupBy("is_gap", "size").count().collect()
        pending = {size: n for is_gap, size, n in size_counts if not is_gap}
        if not pending:
            return reduce(DataFrame.union, assignments)
        n_new = _min_new_sequences(
            pending, {size: n for is_gap, size, n in size_counts if is_gap}, capacity
        )
        new_gaps = spark.range(n_sequences, n_sequences + n_new).select(
            lit(True), "id", lit(capacity)
        )
        n_sequences += n_new
        updated = materialize_columns(
            _step(
                state.filter(col("size") >= min(pending)).union(new_gaps), max(pending)
            )
        )
        assignments.append(
            updated.select(col("id").alias("sequence_id"), inline("took"))
        )
        state = updated.drop("took")


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` so that no sequence's total ``length`` exceeds ``capacity``.

    Pieces are laid out contiguously from offset 0, longest first. Ties on length are broken by input order, and
    duplicate rows are placed separately. A row whose length is null, below 1 or above the capacity cannot be placed
    and gets nulls. Empty input yields empty output. Other columns pass through; existing ``sequence_id`` and
    ``offset`` columns are overwritten.
    """
    size = when(col("length").between(1, capacity), col("length").cast("int"))
    piece_id = monotonically_increasing_id()
    rows = materialize_columns(
        pieces.select(piece_id.alias("id"), size.alias("size"), pack_row())
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "id")
    assignments = _assign_sequence_ids(rows.dropna(subset="size"), capacity).select(
        "id",
        "sequence_id",
        (F.sum("size").over(sequence_window) - col("size")).alias("offset"),
    )
    return unpack_row(
        rows.join(assignments, "id", "left"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: sequence_id, n_tokens, ids, per-piece doc_ids and offsets."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
