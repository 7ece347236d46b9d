"""A keyed, date-partitioned Parquet table that supports upserts without a full rewrite."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from grandstand.operators.aggregates import distinct_days
from grandstand.sources.markers import find_existing_paths, read_marker, write_marker
from grandstand.sources.schemas import to_ddl
from grandstand.sources.tables import create_empty_df, store
from grandstand.sources.workspace import materialize


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one row per key under ``<folder>/rows``, partitioned by the day, month or year of ``dated_by``.

    An update lists, reads and rewrites only the affected partitions. Their new content is first written in full to
    ``<folder>/staged`` and marked as pending, so that the next read or update can complete an interrupted
    overwrite. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    dated_by: str
    period: str = "month"

    @property
    def created(self) -> bool:
        """Whether the initial write has completed."""
        return bool(read_marker(self.spark, f"{self.folder}/created"))

    def read(self) -> DataFrame:
        """Return the current rows, completing any pending update first."""
        if not self.created:
            return create_empty_df(self.spark, to_ddl(self.columns))
        self._publish_pending()
        return self._scan("rows").drop("period")

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert ``df``, replacing existing rows with the same keys. ``df`` must have one row per key.

        Returns all rows of the affected partitions. The result is valid until the next update.
        """
        return self._update(
            df,
            lambda existing_df, new_df: existing_df.join(
                new_df, list(self.keys), "left_anti"
            ).unionByName(new_df),
        )

    def merge(
        self, df: DataFrame, resolve_conflicts: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like ``upsert``, but ``resolve_conflicts`` reduces the existing and new rows to one row per key."""
        return self._update(
            df,
            lambda existing_df, new_df: resolve_conflicts(
                existing_df.unionByName(new_df)
            ),
        )

    def _update(
        self, df: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        new_df = df.select(*self.columns)
        if not self.created:
            self._write(new_df, "static")
            write_marker(self.spark, f"{self.folder}/created", to_ddl(self.columns))
            return new_df
        self._publish_pending()
        new_df = materialize(new_df)
        affected_periods = distinct_days(new_df, self._period_start())
        if self.dated_by not in self.keys:
            # A changed date can move a key out of its current partition.
            affected_periods |= distinct_days(
                self._scan("rows").join(new_df, list(self.keys), "left_semi"), "period"
            )
        if not affected_periods:
            return new_df
        staged_df = store(
            combine(self._read_periods(affected_periods), new_df),
            f"{self.folder}/staged",
        )
        write_marker(
            self.spark,
            f"{self.folder}/pending",
            " ".join(map(str, sorted(affected_periods))),
        )
        self._publish_pending()
        return staged_df

    def _publish_pending(self) -> None:
        pending_periods = read_marker(self.spark, f"{self.folder}/pending").split()
        if not pending_periods:
            return
        staged_df = self._scan("staged").drop("period")
        self._write(staged_df, "dynamic")
        if self.dated_by not in self.keys:
            for empty_period in set(pending_periods) - set(
                map(str, distinct_days(staged_df, self._period_start()))
            ):
                store(staged_df.limit(0), f"{self.folder}/rows/period={empty_period}")
        write_marker(self.spark, f"{self.folder}/pending", "")

    def _period_start(self) -> Column:
        return (
            col(self.dated_by)
            if self.period == "day"
            else trunc(self.dated_by, self.period)
        ).alias("period")

    def _scan(self, part: str) -> DataFrame:
        return self.spark.read.schema(
            to_ddl({**self.columns, "period": "date"})
        ).parquet(f"{self.folder}/{part}")

    def _read_periods(self, periods: Collection[dt.date]) -> DataFrame:
        paths = find_existing_paths(
            self.spark,
            f"{self.folder}/rows",
            (f"period={period}" for period in periods),
        )
        schema = to_ddl(self.columns)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        rebalanced_df = df.select(*self.columns, self._period_start()).hint(
            "rebalance", "period"
        )
        writer = rebalanced_df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(f"{self.folder}/rows", mode="overwrite", partitionBy="period")
