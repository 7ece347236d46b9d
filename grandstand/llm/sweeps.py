"""Distributed prefix sums over a whole table, without moving it to a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from grandstand.sources.workspace import materialize_columns


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer column ``value_col`` over all preceding rows in the given order.

    Rows are range-partitioned and sorted; each partition computes local prefix sums, which are then offset by the total
    of the preceding partitions. End ``order_by`` with a high-cardinality column so large groups can span partitions.
    """

    def add_local_prefix_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            values = batch[value_col].to_numpy().astype(np.int64)
            yield batch.append_column(
                output_col, pa.array(running_total + np.cumsum(values) - values)
            )
            running_total += values.sum()

    schema = StructType([*df.schema, StructField(output_col, LongType())])
    local_sums = materialize_columns(
        df.orderBy(*order_by)
        .mapInArrow(add_local_prefix_sum, schema)
        .withColumn("range_id", spark_partition_id())
    )
    # Safe to coalesce: one row per shuffle partition, regardless of data size.
    partition_totals = (
        local_sums.groupBy("range_id").agg(F.sum(value_col).alias("total")).coalesce(1)
    )
    offset = F.sum("total").over(Window.orderBy("range_id")) - col("total")
    with_offsets = local_sums.join(
        broadcast(partition_totals.select("range_id", offset.alias("shift"))),
        "range_id",
    )
    return with_offsets.select(
        *df.columns, (col(output_col) + col("shift")).alias(output_col)
    )
