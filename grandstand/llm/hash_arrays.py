"""Memory-mapped lookup tables stored as sorted hash arrays, with one file per shard.

Each shard is an Arrow file that stores 48 bits of each hash beyond what the shard id implies: a 16-bit prefix that
indexes an offset array, and the next 32 bits in sorted order. Value rows are dictionary-encoded: each distinct row is
stored once, and each hash holds the index of its row.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from grandstand.llm.arrays import hash_rows, lengths_to_offsets
from grandstand.llm.blocks import group_by_shard


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _split_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> np.uint64(48)).astype(np.int64), (hashes >> np.uint64(16)).astype(
        np.uint32
    )


def _is_mounted(folder: str) -> bool:
    return folder.startswith("file:")


def _locate(folder: str) -> tuple[FileSystem, str]:
    path = folder.removeprefix("file:")
    return (
        (LocalFileSystem(), path)
        if path.startswith("/")
        else FileSystem.from_uri(path.replace("s3a://", "s3://"))
    )


def write_shard(
    table: str,
    shard: int,
    hashes: np.ndarray,
    values: np.ndarray,
    summary: Sequence[int],
) -> None:
    """Write ascending hashes and their value columns to a shard. A retried task replaces the file in a single move."""
    codes, uniques = pd.factorize(hash_rows(values))
    unique_indices = np.empty(len(uniques), dtype=np.int64)
    unique_indices[codes] = np.arange(len(codes))
    prefixes, suffixes = _split_hashes(hashes)
    offsets = lengths_to_offsets(np.bincount(prefixes, minlength=1 << 16))
    arrays = {
        "starts": _downcast(offsets),
        "tails": suffixes,
        "codes": _downcast(codes),
    }
    arrays["rows"] = _downcast(values[:, unique_indices].T.ravel())
    list_arrays = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    batch = pa.record_batch(
        list_arrays, metadata={"summary": json.dumps([int(value) for value in summary])}
    )

    file_system, folder = _locate(table)
    file_system.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    file_system.move(temp_path, f"{folder}/{shard}.arrow")


def read_summary(table: str, shard: int) -> list[int]:
    """Read a shard's summary metadata without loading its arrays."""
    file_system, folder = _locate(table)
    with file_system.open_input_file(f"{folder}/{shard}.arrow") as file:
        return json.loads(pa.ipc.open_file(file).schema.metadata[b"summary"])


def make_mappable(spark: SparkSession, folder: str) -> None:
    """Download a remote folder once per executor, since memory mapping needs local files. Its name must be unique."""
    if not _is_mounted(folder):
        spark.sparkContext.addFile(folder, recursive=True)


def resolve_mappable_path(folder: str) -> str:
    """Return the local path at which a task can read a folder after ``make_mappable``."""
    return (
        _locate(folder)[1]
        if _is_mounted(folder)
        else SparkFiles.get(posixpath.basename(folder))
    )


class MappedTable:
    """A memory-mapped lookup table. Pages are loaded on demand, shared by all workers on a machine, and evictable.

    If the path is in remote storage, the requested shards are read into memory instead.
    """

    def __init__(self, path: str, n_shards: int, n_columns: int) -> None:
        self.path = path
        self.n_shards = n_shards
        self.n_columns = n_columns
        self.shards: dict[int, list[np.ndarray]] = {}

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self.shards:
            file_system, folder = _locate(self.path)
            open_file = (
                pa.memory_map
                if isinstance(file_system, LocalFileSystem)
                else file_system.open_input_file
            )
            with open_file(f"{folder}/{shard}.arrow") as file:
                batch = pa.ipc.open_file(file).get_batch(0)
                self.shards[shard] = [
                    column.values.to_numpy() for column in batch.columns
                ]
        return self.shards[shard]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value columns for the given hashes, with zeros for hashes not in the table."""
        result = np.zeros((self.n_columns, len(hashes)), dtype=np.int64)
        order, shard_slices = group_by_shard(hashes, self.n_shards)
        prefixes, all_targets = _split_hashes(hashes[order])
        for shard, span in shard_slices:
            offsets, suffixes, codes, rows = self._arrays(shard)
            if not len(suffixes):
                continue
            targets = all_targets[span]
            pos = offsets[prefixes[span]].astype(np.int64)
            end = offsets[prefixes[span] + 1]
            # Vectorised binary search for the last suffix that is less than or equal to each target.
            for power in reversed(range(int((end - pos).max()).bit_length())):
                probe = pos + (1 << power)
                pos += (
                    (probe < end) & (suffixes.take(probe, mode="clip") <= targets)
                ) * (1 << power)
            is_match = (pos < end) & (suffixes.take(pos, mode="clip") == targets)
            values = rows.reshape(-1, self.n_columns).take(
                codes.take(pos, mode="clip"), axis=0
            )
            result[:, span] = values.T * is_match
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return result.take(inverse_order, axis=1)
