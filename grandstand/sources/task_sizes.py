"""Size Spark tasks by row count.

Spark sizes tasks by compressed bytes. A row of a daily table takes a few bytes compressed but about a hundred in
memory, so a default-sized task would sort or hash gigabytes and spill to disk.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from grandstand.sources.markers import get_size_bytes
from grandstand.sources.parallel import for_each_table
from grandstand.sources.tables import read_table, table_path
from grandstand.sources.workspace import session_setting

ROWS_PER_TASK = 500_000
SHUFFLED_ROW_BYTES = 16


@contextmanager
def tasks_sized_for(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Iterator[None]:
    """Temporarily tune partitioning so that task count, rather than task size, grows with the named tables.

    Row counts come from the Parquet footers. A scan task cannot be smaller than a Parquet row group.
    """

    def get_table_size(name: str) -> tuple[int, int]:
        return read_table(spark, data_dir, name).count(), get_size_bytes(
            spark, table_path(data_dir, name)
        )

    large_table_sizes = [
        (n_rows, n_bytes)
        for n_rows, n_bytes in for_each_table(spark, names, get_table_size)
        if n_rows > ROWS_PER_TASK
    ]
    with ExitStack() as stack:
        if large_table_sizes:
            split_bytes = min(
                math.ceil(n_bytes * ROWS_PER_TASK / n_rows)
                for n_rows, n_bytes in large_table_sizes
            )
            n_tasks = max(
                math.ceil(n_rows / ROWS_PER_TASK) for n_rows, _ in large_table_sizes
            )
            settings = {
                "spark.sql.files.maxPartitionBytes": split_bytes,
                "spark.sql.files.openCostInBytes": split_bytes // 32,
                "spark.sql.shuffle.partitions": max(
                    n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
                ),
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": ROWS_PER_TASK
                * SHUFFLED_ROW_BYTES,
            }
            for name, value in settings.items():
                stack.enter_context(session_setting(spark, name, str(value)))
        yield
