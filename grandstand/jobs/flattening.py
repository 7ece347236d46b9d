"""Flatten landed JSON documents into date-partitioned CSV tables."""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    from_json,
    isnull,
    size,
    to_json,
    when,
)

from grandstand.functions.calendar import is_in_dates
from grandstand.functions.json_values import parse_object
from grandstand.jobs.landing import GAMES, SCHEDULES, Landing, fetched_before
from grandstand.operators.aggregates import distinct_days
from grandstand.plans.game_documents import (
    FLAT_GAME_SECTIONS,
    GAME_LABELS,
    LINEUPS,
    flatten_games,
    game_fields,
)
from grandstand.plans.responses import (
    FETCH_ORDER,
    SCHEDULE_REQUEST_KEYS,
    is_saved,
    triage_schedules,
    merge_documents_with_action,
)
from grandstand.plans.schedules import (
    FLAT_SCHEDULE_COLUMNS,
    charted_games,
    flatten_schedules,
    game_entries,
)
from grandstand.sources.dated_folders import (
    blank_csv_day,
    gather_by_day,
    json_day_versions,
    read_csv_tree,
    replace_csv_days,
)
from grandstand.sources.markers import exists, read_marker, write_marker
from grandstand.sources.schemas import to_ddl
from grandstand.sources.tables import (
    create_empty_df,
    read_parquet_or_empty,
    read_table,
    repartition_for_parsing,
    store,
)
from grandstand.sources.workspace import new_temp_path, materialize, small_file_packing

log = logging.getLogger(__name__)

# Default date ranges to flatten.
FIRST_SCHEDULE_YEAR = 2002
FIRST_GAME_DAY = dt.date(2021, 2, 1)
LAST_GAME_DAY = dt.date(2023, 12, 31)

FINISHED_SCHEDULES = "finished_schedules"


@dataclass(frozen=True)
class FlatTableSpec:
    """A date-partitioned CSV table built from a crawl's landed documents, optionally limited to ``sections``."""

    folder: str
    crawl: Landing
    flatten: Callable[[DataFrame], DataFrame]
    columns: Mapping[str, str]
    sections: Sequence[str] | None = None

    def update(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        first_day: dt.date,
        last_day: dt.date,
    ) -> None:
        """Overwrite only the partitions in the date range whose landed files changed since they were flattened.

        The checkpoint is updated after the partitions are written, so an interrupted run is safe to retry.
        """
        checkpoint_path = f"{output_dir}/flattened/{self.folder}"
        processed_versions = json.loads(read_marker(spark, checkpoint_path) or "{}")
        with small_file_packing(spark):
            versions = json_day_versions(spark, f"{landing_dir}/{self.crawl.folder}")
        changed = {
            day: version
            for day, version in versions.items()
            if first_day <= day <= last_day
            and processed_versions.get(str(day)) != version
        }
        if changed:
            documents = self.crawl.read_documents(spark, landing_dir, self.sections)
            with small_file_packing(spark):
                self._replace(
                    documents.filter(is_in_dates("request_date", changed)),
                    changed,
                    output_dir,
                )
            write_marker(
                spark,
                checkpoint_path,
                json.dumps(
                    processed_versions
                    | {str(day): version for day, version in changed.items()}
                ),
            )

    def read(
        self,
        spark: SparkSession,
        output_dir: str,
        first_day: dt.date = dt.date.min,
        last_day: dt.date = dt.date.max,
    ) -> DataFrame:
        """Read the rows in a date range. Strings are never written as null, so null strings are restored to empty."""
        if not exists(spark, f"{output_dir}/{self.folder}"):
            return create_empty_df(spark, to_ddl(self.columns))
        return read_csv_tree(
            spark, f"{output_dir}/{self.folder}", self.columns, first_day, last_day
        ).fillna("")

    def _replace(
        self, documents: DataFrame, days: Collection[dt.date], output_dir: str
    ) -> None:
        """Overwrite the given days with the flattened documents, and report files with unreadable documents."""
        spark = documents.sparkSession
        table_dir = f"{output_dir}/{self.folder}"
        is_unreadable = isnull("document")
        read_metrics = Observation()
        write_metrics = Observation()
        flat_df = self.flatten(
            documents.observe(
                read_metrics, count_if(is_unreadable).alias("n_unreadable")
            ).filter(~is_unreadable)
        )
        replace_csv_days(
            flat_df.observe(
                write_metrics, collect_set("request_date").cast("string").alias("days")
            ),
            table_dir,
        )
        written_days = set(write_metrics.get["days"].strip("[]").split(", "))
        for day in days:
            if str(day) not in written_days:
                blank_csv_day(spark, table_dir, day, self.columns)

        # The count observed during the write usually avoids a second scan of the landing directory.
        n_unreadable = read_metrics.get["n_unreadable"]
        report_path = f"{output_dir}/reports/{self.folder}"
        if n_unreadable or exists(spark, report_path):
            log.warning(
                "%s: skipped %d unreadable documents", self.folder, n_unreadable
            )
            report = (
                documents.filter(is_unreadable)
                .groupBy("request_date", "file")
                .agg(count("*").alias("n_unreadable"))
            )
            retained_report = read_parquet_or_empty(
                spark, report_path, report.schema
            ).filter(~is_in_dates("request_date", days))
            store(
                materialize(
                    retained_report.union(report) if n_unreadable else retained_report
                ),
                report_path,
            )


def _flatten_games_for_csv(documents: DataFrame) -> DataFrame:
    return flatten_games(documents).withColumns(
        {name: to_json(name) for name in LINEUPS}
    )


_GAME_KEY = {"request_date": "date", "game_pk": "bigint"}
_GAME_COLUMNS = (
    _GAME_KEY
    | {"fetch_id": "bigint"}
    | dict.fromkeys((*GAME_LABELS, *LINEUPS), "string")
)

FLAT_SCHEDULES = FlatTableSpec(
    "processed_schedules", SCHEDULES, flatten_schedules, FLAT_SCHEDULE_COLUMNS
)
FLAT_GAMES = FlatTableSpec(
    "processed_games", GAMES, _flatten_games_for_csv, _GAME_COLUMNS, FLAT_GAME_SECTIONS
)
GAME_FIELDS = FlatTableSpec(
    "processed_game_fields",
    GAMES,
    game_fields,
    _GAME_KEY | {"field": "string", "value": "string"},
)


def read_flat_schedules(
    spark: SparkSession, output_dir: str, start_year: int = dt.MINYEAR
) -> DataFrame:
    """Read the flattened schedules from ``start_year`` onward."""
    return FLAT_SCHEDULES.read(spark, output_dir, dt.date(start_year, 1, 1))


def read_flat_games(
    spark: SparkSession,
    output_dir: str,
    first_day: dt.date = dt.date.min,
    last_day: dt.date = dt.date.max,
) -> DataFrame:
    """Read the flattened games in a date range, parsing the JSON-encoded lineups back into arrays."""
    games = FLAT_GAMES.read(spark, output_dir, first_day, last_day)
    return games.withColumns(
        {name: from_json(name, "array<bigint>") for name in LINEUPS}
    )


def write_flat_schedules(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    start_year: int = FIRST_SCHEDULE_YEAR,
) -> None:
    """Flatten the already landed schedules from ``start_year`` onward."""
    FLAT_SCHEDULES.update(
        spark, landing_dir, output_dir, dt.date(start_year, 1, 1), dt.date.max
    )


def write_flat_games(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    first_day: dt.date = FIRST_GAME_DAY,
    last_day: dt.date = LAST_GAME_DAY,
) -> None:
    """Flatten the already landed games in a date range."""
    FLAT_GAMES.update(spark, landing_dir, output_dir, first_day, last_day)


def schedule_flatten_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_year: int = FIRST_SCHEDULE_YEAR,
) -> DataFrame:
    """Land the schedule documents and flatten them to CSV, one row per game and at-bat."""
    output_dir = output_dir or new_temp_path(spark, "schedule-flatten")
    SCHEDULES.land(read_table(spark, data_dir, SCHEDULES.log), output_dir)
    write_flat_schedules(spark, output_dir, output_dir, start_year)
    return read_flat_schedules(spark, output_dir, start_year)


def game_flatten_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: dt.date = FIRST_GAME_DAY,
    last_day: dt.date = LAST_GAME_DAY,
) -> DataFrame:
    """Land the game documents and flatten them to CSV, one row per game, excluding the large sections.

    Returns the rows in the date range. Partitions outside the range are left unchanged.
    """
    output_dir = output_dir or new_temp_path(spark, "game-flatten")
    GAMES.land(read_table(spark, data_dir, GAMES.log), output_dir)
    write_flat_games(spark, output_dir, output_dir, first_day, last_day)
    return read_flat_games(spark, output_dir, first_day, last_day).drop("fetch_id")


def game_flatten_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stopped_on: dt.date = dt.date(2023, 1, 1),
    first_day: dt.date = dt.date(2022, 1, 1),
    last_day: dt.date = LAST_GAME_DAY,
) -> DataFrame:
    """Flatten the games fetched before ``stopped_on``, then backfill a date range from all responses.

    Returns the full CSV table, with a run_number identifying the run responsible for each row's partition.
    """
    output_dir = output_dir or new_temp_path(spark, "game-backfill")
    responses = read_table(spark, data_dir, GAMES.log)
    GAMES.land(responses.filter(fetched_before(stopped_on)), f"{output_dir}/first_run")
    write_flat_games(
        spark,
        f"{output_dir}/first_run",
        output_dir,
        FIRST_GAME_DAY,
        stopped_on - dt.timedelta(days=1),
    )
    GAMES.land(
        responses.filter(col("request_date").between(first_day, last_day)), output_dir
    )
    write_flat_games(spark, output_dir, output_dir, first_day, last_day)
    games = read_flat_games(spark, output_dir)
    run_number = (
        when(col("request_date").between(first_day, last_day), 2)
        .otherwise(1)
        .alias("run_number")
    )
    return games.select(*_GAME_KEY, run_number, *games.drop(*_GAME_KEY).columns)


def game_document_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: dt.date = FIRST_GAME_DAY,
    last_day: dt.date = LAST_GAME_DAY,
) -> DataFrame:
    """Land the game documents and flatten them to CSV, one row per top-level field except the four large sections."""
    output_dir = output_dir or new_temp_path(spark, "game-fields")
    GAMES.land(read_table(spark, data_dir, GAMES.log), output_dir)
    GAME_FIELDS.update(spark, output_dir, output_dir, first_day, last_day)
    return GAME_FIELDS.read(spark, output_dir, first_day, last_day)


def update_flat_schedules(
    responses: DataFrame, output_dir: str, start_year: int = FIRST_SCHEDULE_YEAR
) -> DataFrame:
    """Overwrite only the partitions with a new or replaced document, and return every document's action.

    Responses are checkpointed after their partitions are written, and only days with unprocessed responses
    are parsed. If a run fails between the write and the checkpoint, the next run overwrites those partitions.
    """
    checkpoint_path = f"{output_dir}/{FINISHED_SCHEDULES}"
    in_range = col("request_date") >= dt.date(start_year, 1, 1)
    summaries = _summarize_responses(repartition_for_parsing(responses))
    processed = read_parquet_or_empty(
        responses.sparkSession, checkpoint_path, summaries.schema
    ).filter(in_range)
    pending_days = distinct_days(
        responses.filter(in_range).join(processed, "fetch_id", "left_anti"),
        "request_date",
    )
    pending = materialize(
        summaries.filter(is_in_dates("request_date", pending_days)).join(
            processed, "fetch_id", "left_anti"
        )
    )
    merged = merge_documents_with_action(
        processed.filter(is_saved()), pending.filter(is_saved()), SCHEDULE_REQUEST_KEYS
    )
    documents = materialize(
        merged.select(*SCHEDULE_REQUEST_KEYS, "fetch_id", "action", "n_games", "filled")
    )
    if pending_days:
        _rewrite_changed_days(
            responses, documents, f"{output_dir}/{FLAT_SCHEDULES.folder}"
        )
        pending.write.parquet(checkpoint_path, mode="append")
    return documents.drop("filled")


def _summarize_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome, its game count and whether it produces any flattened rows."""
    n_games = size(game_entries()).cast("bigint")
    has_rows = (n_games > 0) | (
        size(F.flatten(charted_games("at_bat_index")["at_bats"])) > 0
    )
    summary_columns = (n_games.alias("n_games"), has_rows.alias("filled"))
    return triage_schedules(responses).select(
        *SCHEDULE_REQUEST_KEYS, *FETCH_ORDER, "outcome", *summary_columns
    )


def _rewrite_changed_days(
    responses: DataFrame, documents: DataFrame, table_dir: str
) -> None:
    changed_days = distinct_days(
        documents.filter(col("action") != "kept"), "request_date"
    )
    on_changed_day = is_in_dates("request_date", changed_days)
    nonempty_keys = documents.filter(on_changed_day & col("filled")).select(
        *SCHEDULE_REQUEST_KEYS, "fetch_id"
    )
    bodies = gather_by_day(responses.filter(on_changed_day), nonempty_keys)
    replace_csv_days(
        flatten_schedules(bodies.withColumn("document", parse_object(col("body")))),
        table_dir,
    )
    for day in changed_days - distinct_days(nonempty_keys, "request_date"):
        blank_csv_day(responses.sparkSession, table_dir, day, FLAT_SCHEDULE_COLUMNS)


def schedule_flatten_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    start_year: int = FIRST_SCHEDULE_YEAR,
) -> DataFrame:
    """Incrementally update the flattened schedules from the crawl log, overwriting only changed partitions."""
    return update_flat_schedules(
        read_table(spark, data_dir, SCHEDULES.log), output_dir, start_year
    )


def schedule_flatten_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stopped_on: dt.date = dt.date(2021, 7, 1),
) -> DataFrame:
    """Flatten the schedules fetched before ``stopped_on``, then resume with the rest.

    Returns whether the resumed run kept, replaced or added each document.
    """
    output_dir = output_dir or new_temp_path(spark, "schedule-resume")
    responses = read_table(spark, data_dir, SCHEDULES.log)
    update_flat_schedules(
        responses.filter(col("fetched_at").cast("date") < stopped_on), output_dir
    )
    return update_flat_schedules(responses, output_dir)
