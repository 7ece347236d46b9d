"""Join texts against stored lookup tables of any size.

Tables that fit on one machine are memory-mapped in full by every worker, so the texts are not shuffled. Larger tables
use a distributed lookup: each chunk of texts (identified by the ``parcel`` column) requests the hashes it needs from
each shard, tasks serve the requests by mapping one shard at a time, and the chunk is processed with the returned
subset. Hashes are deduplicated per chunk, so frequent words do not cause skew. Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from grandstand.llm.arrays import iter_text_chunks
from grandstand.llm.blocks import group_by_shard
from grandstand.llm.hash_arrays import MappedTable, make_mappable, resolve_mappable_path
from grandstand.sources.markers import get_size_bytes
from grandstand.sources.tables import create_empty_df
from grandstand.sources.workspace import materialize_columns

# Total table size expected to fit on a worker's local disk, and mostly in its page cache.
MAX_MAPPED_BYTES = 64 << 30
REQUEST_SCHEMA = "parcel long, table long, shard long, hashes binary"
RESPONSE_SCHEMA = "parcel long, table long, entries binary"


class StoredTable(NamedTuple):
    """Location and shape of a table stored as sorted hash arrays."""

    location: str
    n_shards: int
    n_columns: int


class TableSubset:
    """The table entries requested by one chunk."""

    def __init__(self, blocks: Iterable[bytes], n_columns: int) -> None:
        parts = [
            np.frombuffer(zstandard.decompress(block), np.int64).reshape(
                1 + n_columns, -1
            )
            for block in blocks
        ]
        # Missing hashes get index -1, which selects the trailing all-zero entry.
        entries = np.hstack([*parts, np.zeros((1 + n_columns, 1), dtype=np.int64)])
        self.hashes = pd.Index(entries[0, :-1])
        self.values = entries[1:]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value columns for the given hashes, with zeros for missing hashes."""
        return self.values[:, self.hashes.get_indexer(hashes.view(np.int64))]


Tables = Sequence[MappedTable | TableSubset]
ChunkMapper = Callable[[pa.RecordBatch, Tables], pa.RecordBatch]


class Lookup(NamedTuple):
    """Tables to query, and a function that computes a chunk's hashes for each, given the tables of earlier lookups."""

    tables: Sequence[StoredTable]
    hashes: Callable[[pa.RecordBatch, Tables], Iterable[np.ndarray]]


def map_with_tables(
    texts: DataFrame,
    lookups: Sequence[Lookup],
    mapper: ChunkMapper,
    schema: str,
    max_mapped_bytes: int,
) -> DataFrame:
    """Apply ``mapper`` to each chunk of rows, passing the tables of all lookups in order. ``text`` must be non-null."""
    spark = texts.sparkSession
    stored = [table for lookup in lookups for table in lookup.tables]
    if (
        sum(get_size_bytes(spark, table.location) for table in stored)
        > max_mapped_bytes
    ):
        return _map_with_table_subsets(texts, lookups, mapper, schema)
    for table in stored:
        make_mappable(spark, table.location)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = [
            MappedTable(resolve_mappable_path(location), *shape)
            for location, *shape in stored
        ]
        for chunk in iter_text_chunks(batches):
            yield mapper(chunk, tables)

    return texts.mapInArrow(process_partition, schema)


def _map_with_table_subsets(
    texts: DataFrame, lookups: Sequence[Lookup], mapper: ChunkMapper, schema: str
) -> DataFrame:
    # Materialize so that chunk assignments are stable across task retries and recomputation.
    chunks = materialize_columns(
        texts.mapInArrow(_assign_chunk_ids, f"{texts.schema.toDDL()}, parcel long")
    )
    responses = create_empty_df(texts.sparkSession, RESPONSE_SCHEMA)
    stored = ()
    for lookup in lookups:
        requests = _map_cogrouped_chunks(
            chunks,
            responses,
            stored,
            partial(_build_lookup_requests, lookup),
            REQUEST_SCHEMA,
        )
        stored = (*stored, *lookup.tables)
        by_shard = requests.repartition("table", "shard").sortWithinPartitions(
            "table", "shard"
        )
        responses = by_shard.mapInArrow(
            partial(_serve_lookup_requests, stored), RESPONSE_SCHEMA
        ).union(responses)
    return _map_cogrouped_chunks(chunks, responses, stored, mapper, schema)


def _assign_chunk_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk_id, chunk in enumerate(
        iter_text_chunks(batches), start=TaskContext.get().partitionId() << 32
    ):
        yield chunk.append_column("parcel", pa.repeat(chunk_id, len(chunk)))


def _map_cogrouped_chunks(
    chunks: DataFrame,
    responses: DataFrame,
    stored: Sequence[StoredTable],
    mapper: ChunkMapper,
    schema: str,
) -> DataFrame:
    def process_group(rows: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        subsets = [
            TableSubset(
                chunk_responses.filter(pc.field("table") == table_id)[
                    "entries"
                ].to_pylist(),
                table.n_columns,
            )
            for table_id, table in enumerate(stored)
        ]
        (chunk,) = rows.combine_chunks().to_batches()
        return pa.Table.from_batches([mapper(chunk, subsets)])

    return (
        chunks.groupBy("parcel")
        .cogroup(responses.groupBy("parcel"))
        .applyInArrow(process_group, schema)
    )


def _build_lookup_requests(
    lookup: Lookup, chunk: pa.RecordBatch, earlier: Tables
) -> pa.RecordBatch:
    chunk_id = chunk["parcel"][0].as_py()
    requests = []
    for table_id, (table, hashes) in enumerate(
        zip(lookup.tables, lookup.hashes(chunk, earlier)), start=len(earlier)
    ):
        unique_hashes = np.sort(pd.unique(hashes))
        sort_idx, parts = group_by_shard(unique_hashes, table.n_shards)
        requests += [
            {
                "parcel": chunk_id,
                "table": table_id,
                "shard": shard,
                "hashes": unique_hashes[sort_idx[part]].tobytes(),
            }
            for shard, part in parts
        ]
    return pa.RecordBatch.from_pylist(requests)


def _serve_lookup_requests(
    stored: Sequence[StoredTable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Requests are sorted by shard, so each shard can be evicted when the next one is opened.
    @lru_cache(maxsize=1)
    def open_shard(table_id: int, shard: int) -> MappedTable:
        return MappedTable(*stored[table_id])

    def fetch_entries(request: dict) -> bytes:
        hashes = np.frombuffer(request["hashes"], np.uint64)
        values = open_shard(request["table"], request["shard"]).look_up(hashes)
        return compressor.compress(
            np.vstack([hashes.view(np.int64), values])[:, values.any(axis=0)].tobytes()
        )

    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        entries = pa.array(map(fetch_entries, batch.to_pylist()), pa.binary())
        yield batch.select(["parcel", "table"]).append_column("entries", entries)
