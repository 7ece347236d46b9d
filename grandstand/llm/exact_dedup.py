"""Collision-free exact duplicate detection by block ranking.

Texts are split into fixed-size blocks, and each block is replaced with its rank among all distinct blocks. Adjacent
ranks are then paired and ranked in the same way until each text has a single rank (following Karp, Miller and
Rosenberg 1972). Two texts end with the same rank at the same level if and only if they are equal; no hash is compared.
The texts are shuffled once, and each subsequent level has at most two thirds as many rows as the previous one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    inline,
    lag,
    lit,
    shiftright,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)

from grandstand.llm.rows import text_key, unpack_row, pack_row
from grandstand.llm.text import bind_once, lower_ascii, extract_matches, text_or_empty
from grandstand.operators.joins import allow_skew_split
from grandstand.sources.workspace import materialize_columns, session_setting

BLOCK_CHARS = 1024
# Spark collects a sample to choose range partition bounds. Blocks are large sort keys, so keep the sample small.
RANGE_SAMPLE_SIZE_CONF = (
    "spark.sql.execution.rangeExchange.sampleSizePerPartition",
    "10",
)


def normalised_text() -> Column:
    """Return the text used for comparison, with A-Z lowercased and null replaced by an empty string."""
    return lower_ascii(text_or_empty())


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number runs of equal blocks in a sorted partition from 1, keeping only each batch's first and last block text."""
    n_runs, previous_block = 0, None
    for batch in batches:
        blocks = batch["block"]
        is_run_start = np.concatenate(
            [
                [blocks[0].as_py() != previous_block],
                pc.not_equal(blocks[1:], blocks[:-1]),
            ]
        )
        runs = n_runs + np.cumsum(is_run_start, dtype=np.int64)
        n_runs = runs[-1]
        previous_block = blocks[-1].as_py()
        is_interior = np.ones(len(blocks), dtype=bool)
        is_interior[[0, -1]] = False
        bounds = blocks.take(pa.array(np.arange(len(blocks)), mask=is_interior))
        yield batch.select(["text_key", "position"]).append_column(
            "run", pa.array(runs)
        ).append_column("edge", bounds)


def _rank_blocks(blocks: DataFrame) -> DataFrame:
    """Replace each ``block`` with its global dense rank, in the ``name`` column.

    The sort key also includes the text key and position, so copies of a frequent block can span multiple range
    partitions. A partition that starts with the previous partition's last block reuses that block's rank.
    """
    schema = (
        f"{blocks.select('text_key', 'position').schema.toDDL()}, run long, edge string"
    )
    numbered = blocks.orderBy("block", "text_key", "position").mapInArrow(
        _number_runs, schema
    )
    with session_setting(blocks.sparkSession, *RANGE_SAMPLE_SIZE_CONF):
        runs = materialize_columns(
            numbered.withColumn("range_id", spark_partition_id())
        )
    # One row per shuffle partition, regardless of data size.
    partition_stats = runs.groupBy("range_id").agg(
        F.min("edge").alias("first"),
        F.max("edge").alias("last"),
        F.max("run").alias("n_runs"),
    )
    window = Window.orderBy("range_id")
    n_new = col("n_runs") - col("first").eqNullSafe(lag("last").over(window)).cast(
        "int"
    )
    offset = F.sum("n_new").over(window) - col("n_runs")
    offsets = (
        partition_stats.coalesce(1)
        .withColumn("n_new", n_new)
        .select("range_id", offset.alias("shift"))
    )
    rank = col("run") + col("shift")
    return runs.join(broadcast(offsets), "range_id").select(
        "text_key", "position", rank.alias("name")
    )


def _position_struct(index: Column, total: Column) -> Column:
    return struct(index.alias("index"), total.alias("of")).alias("position")


def _resolve_text_identities(ranks: DataFrame) -> DataFrame:
    """Return each text's final rank and the level at which it was assigned."""
    is_single_block = col("position.of") == 1
    pair_position = _position_struct(
        shiftright("position.index", 1), shiftright(col("position.of") + 1, 1)
    )
    pair_ranks = [
        F.max(when(col("position.index") % 2 == side, col("name"))) for side in (0, 1)
    ]
    resolved = []
    while True:
        identity = struct(lit(len(resolved)).alias("level"), "name").alias("identity")
        resolved.append(ranks.filter(is_single_block).select("text_key", identity))
        pending = ranks.filter(~is_single_block)
        if pending.isEmpty():
            return reduce(DataFrame.union, resolved).distinct()
        ranks = _rank_blocks(
            pending.groupBy("text_key", pair_position).agg(
                concat_ws(" ", *pair_ranks).alias("block")
            )
        )


def mark_exact_duplicates(
    documents: DataFrame, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Annotate each row with its duplicate group's ``identity``, ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Texts are compared in full by ``normalised_text``, regardless of length, so null equals empty. Within a group, the
    row with the largest id is marked as kept, and null ids sort lowest. Repeated rows all count towards the group size
    and get the same flag. Empty input produces empty output. Other columns pass through, but any existing columns
    with the four names above are overwritten.
    """
    # The second regex alternative yields a single block for empty text.
    text_blocks = extract_matches(normalised_text(), rf"(?s).{{1,{block_chars}}}|\A")

    def add_positions(blocks: Column) -> Column:
        return transform(
            blocks,
            lambda block, i: struct(
                _position_struct(i, size(blocks)), block.alias("block")
            ),
        )

    ranks = _rank_blocks(
        documents.select(text_key(), "text").select(
            "text_key", inline(bind_once(text_blocks, add_positions))
        )
    )
    row_counts = (
        ranks.filter(col("position.index") == 0)
        .groupBy("text_key")
        .agg(count("*").alias("n_rows"))
    )
    texts = materialize_columns(
        _resolve_text_identities(ranks).join(row_counts, "text_key")
    )
    groups = texts.groupBy("identity").agg(
        F.max("text_key.doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    text_groups = texts.join(allow_skew_split(groups), "identity")
    return unpack_row(
        documents.select(text_key(), pack_row()).join(text_groups, "text_key"),
        identity=col("identity"),
        keep_id=col("keep_id"),
        group_size=col("group_size"),
        kept=col("text_key.doc_id").eqNullSafe(col("keep_id")),
    )
