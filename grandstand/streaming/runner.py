"""Run streaming queries that write to stored tables through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from grandstand.sources.tables import store


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    Without an ``interval``, such as "5 minutes", the query processes the available files and stops.
    ``files_per_batch`` limits the size of each micro-batch, not the total amount read.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    job_dir: str,
    trigger_config: Pace,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Run the stream, calling ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    After a restart, Spark replays the last batch with the same ID, so ``process_batch`` must be idempotent. It
    receives a Parquet copy of the batch, which can be read several times and, unlike a streaming batch, is
    planned with adaptive query execution.
    """
    spark = stream_df.sparkSession

    def stage_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(f"{job_dir}/last_batch", mode="overwrite")
        process_batch(
            spark.read.schema(batch_df.schema).parquet(f"{job_dir}/last_batch"),
            batch_id,
        )

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
    writer.foreachBatch(stage_and_process_batch).trigger(
        **trigger
    ).start().awaitTermination()


def quarantine_rows(df: DataFrame, job_dir: str, batch_id: int) -> None:
    """Save a micro-batch's rejected rows for inspection."""
    store(df, f"{job_dir}/set_aside/batch_id={batch_id}")
