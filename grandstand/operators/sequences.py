"""Operators that depend on row order.

Per-entity operators expect one row per entity and date. Each window partition is then bounded by the number
of dates, regardless of duplicates in the raw input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lag,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from grandstand.functions.numeric import or_zero
from grandstand.sources.workspace import materialize


def with_run_number(
    df: DataFrame,
    entity_col: str,
    date_col: str,
    state_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number each entity's runs of consecutive equal states from 1, using null-safe comparison."""
    window = Window.partitionBy(entity_col).orderBy(date_col)
    state = struct(*state_cols)
    flagged = df.withColumn(output_col, ~state.eqNullSafe(lag(state).over(window)))
    run_number = count_if(output_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged.withColumn(output_col, run_number.cast("int"))


def with_rows_since(
    df: DataFrame, entity_col: str, date_col: str, event_col: str, output_col: str
) -> DataFrame:
    """Count each entity's rows since ``event_col`` was last true. Rows before the first event count from 1."""
    window = (
        Window.partitionBy(entity_col)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = df.withColumn(output_col, row_number().over(window))
    last_event_row = F.max(when(col(event_col), col(output_col))).over(window)
    return numbered.withColumn(output_col, col(output_col) - or_zero(last_event_row))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, without moving all rows to a single partition.

    Rows are numbered within each range partition of a distributed sort, then offset by the row count of the
    preceding partitions. End ``order_by`` with tie-breaker columns so that tied rows can be split across
    partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "range_id": spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition, regardless of data size.
    partition_sizes = sorted_df.groupBy("range_id").agg(
        count("*").alias("size"), F.min(output_col).alias("first_id")
    )
    rows_before = F.sum("size").over(Window.orderBy("range_id")) - col("size")
    offsets = partition_sizes.select(
        "range_id", (rows_before + 1 - col("first_id")).alias("shift")
    )
    joined = sorted_df.join(broadcast(offsets), "range_id")
    return joined.select(
        (col(output_col) + col("shift")).alias(output_col), *df.columns
    )
