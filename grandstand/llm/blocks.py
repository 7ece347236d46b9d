"""Shuffle large numbers of small integer rows as compressed blocks.

A corpus has about as many n-grams as words, and storing each as its own row would take several times the space of the
text. Each task therefore packs its rows into one block per destination shard, and Spark shuffles the blocks.
When there are so many shards that a block would hold only a few rows, the rows are first routed to a range of shards
and then repartitioned within it, so the cost per row stays constant as the corpus grows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from grandstand.llm.arrays import run_offsets

BLOCK_SCHEMA = "shard int, block binary"
# The number of rows one task can process in about 200 MB of memory.
SHARD_ROWS = 750_000
# Routing to more shards than this in one pass would cost more than an extra shuffle.
MAX_FAN_OUT = 10_000


def choose_shard_count(spark: SparkSession, n_rows: float) -> int:
    """Return a shard count large enough to hold the rows and use every core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / SHARD_ROWS))


def group_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Return the indices that sort hash keys by shard, and each shard's slice of those indices."""
    shards = (keys % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    offsets = run_offsets(shards[order]).tolist()
    return order, [
        (int(shards[order[start]]), slice(start, end))
        for start, end in zip(offsets, offsets[1:])
    ]


def _shuffle_range_sizes(n_shards: int) -> list[int]:
    """Return the size of the shard range that each shuffle routes to. The last size is 1, the target shard."""
    n_shuffles = max(1, math.ceil(math.log(n_shards, MAX_FAN_OUT)))
    fan_out = math.ceil(n_shards ** (1 / n_shuffles))
    return [fan_out**power for power in reversed(range(n_shuffles))]


def partition_into_blocks(
    keys: np.ndarray, n_shards: int, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Partition unsigned integer columns by hash key into ``BLOCK_SCHEMA`` blocks for ``map_shards``."""
    return _route_rows(
        keys % np.uint64(n_shards), _shuffle_range_sizes(n_shards)[0], columns
    )


def _route_rows(
    shards: np.ndarray, range_size: int, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Pack rows into blocks for the next shuffle.

    Within a range of shards, the source partition id selects the destination, and rows carry their target shard.
    """
    if range_size == 1:
        return _pack_blocks(shards, columns)
    return _pack_blocks(
        shards - shards % range_size + TaskContext.get().partitionId() % range_size,
        [shards, *columns],
    )


def _pack_blocks(
    destinations: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    order, shard_slices = group_by_shard(
        destinations, int(destinations.max(initial=0)) + 1
    )
    widths = bytes(
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8) for column in columns
    )
    # The n-th bytes of a column's values are similar, so each byte plane is entropy-coded separately.
    planes = [
        plane
        for column, width in zip(columns, widths)
        for plane in np.ascontiguousarray(
            column[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
        )
    ]
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_block(rows: slice) -> bytes:
        stream = compressor.compressobj(size=len(planes) * (rows.stop - rows.start))
        chunks = [
            stream.compress(plane[rows])
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        return b"".join([widths, *chunks, stream.flush()])

    shards = [shard for shard, _ in shard_slices]
    blocks = [compress_block(rows) for _, rows in shard_slices]
    return pa.record_batch(
        {"shard": pa.array(shards, pa.int32()), "block": pa.array(blocks, pa.binary())}
    )


def _unpack_blocks(batches: Iterable[pa.RecordBatch], n_columns: int) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    blocks = [
        (
            block[:n_columns],
            np.frombuffer(decompressor.decompress(block[n_columns:]), np.uint8),
        )
        for batch in batches
        for block in batch["block"].to_pylist()
    ]
    values = np.zeros(
        (n_columns, sum(len(data) // sum(widths) for widths, data in blocks), 8),
        dtype=np.uint8,
    )
    start = 0
    for widths, data in blocks:
        end = start + len(data) // sum(widths)
        plane_indices = [
            (column, byte)
            for column, width in enumerate(widths)
            for byte in range(width)
        ]
        for (column, byte), plane in zip(
            plane_indices, data.reshape(len(plane_indices), -1)
        ):
            values[column, start:end, byte] = plane
        start = end
    return values.view("<u8")[:, :, 0]


def map_shards(
    blocks: DataFrame,
    n_shards: int,
    n_columns: int,
    func: Callable[[int, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle the blocks and call ``func`` in one task per shard, passing the shard id and its rows as columns."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            TaskContext.get().partitionId(), _unpack_blocks(batches, n_columns)
        )

    def reroute_rows(
        range_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shards, *columns = _unpack_blocks(batches, 1 + n_columns)
        yield _route_rows(shards, range_size, columns)

    for current_size, next_size in pairwise(_shuffle_range_sizes(n_shards)):
        partitioned = blocks.repartitionById(
            math.ceil(n_shards / current_size) * current_size, "shard"
        )
        blocks = partitioned.mapInArrow(partial(reroute_rows, next_size), BLOCK_SCHEMA)
    return blocks.repartitionById(n_shards, "shard").mapInArrow(process_shard, schema)
