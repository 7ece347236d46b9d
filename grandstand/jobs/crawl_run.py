"""Restartable pipeline that lands, indexes and flattens the schedule and game crawls."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, lit, xxhash64

from grandstand.functions.numeric import sum_or_zero
from grandstand.jobs.flattening import (
    FIRST_GAME_DAY,
    FIRST_SCHEDULE_YEAR,
    LAST_GAME_DAY,
    read_flat_games,
    write_flat_games,
    write_flat_schedules,
)
from grandstand.jobs.landing import GAMES, SCHEDULES, publish_index, read_index
from grandstand.operators.reshape import union_by_name
from grandstand.plans.responses import (
    GAME_REQUEST_KEYS,
    SCHEDULE_REQUEST_KEYS,
    is_saved,
)
from grandstand.sources.markers import read_marker, write_marker
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import new_temp_path

log = logging.getLogger(__name__)


def _fingerprint_responses(responses_df: DataFrame) -> str:
    """Return a fingerprint that changes whenever responses are appended to the log."""
    row_count, digest = responses_df.agg(
        count("*"), bit_xor(xxhash64("fetch_id", "fetched_at"))
    ).first()
    return f"{row_count}:{digest}"


def _run_stage(
    spark: SparkSession, marker: str, inputs: str, stage: Callable[[], object]
) -> None:
    """Run a stage with one retry, skipping it if its marker shows it already completed for these inputs."""
    if read_marker(spark, marker) == inputs:
        log.info("%s: already finished", marker)
        return
    write_marker(spark, marker, "started")
    try:
        stage()
    except Exception:
        log.exception("%s: failed, trying once more", marker)
        stage()
    write_marker(spark, marker, inputs)


def land_indexed_games(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Land the documents for games listed in the published index."""
    indexed_keys_df = (
        read_index(spark, output_dir).select(*GAME_REQUEST_KEYS).distinct()
    )
    GAMES.land(read_table(spark, data_dir, GAMES.log), output_dir, only=indexed_keys_df)


def _request_progress(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compute n_requests and n_documents per schedule request, for aggregation by day."""
    grouped_requests = SCHEDULES.read_outcomes(spark, output_dir).groupBy(
        *SCHEDULE_REQUEST_KEYS
    )
    return grouped_requests.agg(
        F.max(is_saved()).cast("int").alias("n_documents")
    ).withColumn("n_requests", lit(1))


def _game_progress(
    spark: SparkSession, output_dir: str, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Compute n_listed, n_landed and n_flattened per indexed game, for aggregation by day. Null keys never match."""
    saved_df = (
        GAMES.read_outcomes(spark, output_dir)
        .filter(is_saved())
        .select(*GAME_REQUEST_KEYS)
        .distinct()
    )
    stages = {
        "n_listed": read_index(spark, output_dir),
        "n_landed": saved_df.dropna(),
        "n_flattened": read_flat_games(spark, output_dir, first_day, last_day).dropna(
            subset=GAME_REQUEST_KEYS
        ),
    }
    tagged_df = union_by_name(
        df.select(*GAME_REQUEST_KEYS, lit(name).alias("stage"))
        for name, df in stages.items()
    )
    counts_df = tagged_df.groupBy(*GAME_REQUEST_KEYS).agg(
        *(count_if(col("stage") == name).alias(name) for name in stages)
    )
    return counts_df.filter(col("n_listed") > 0).withColumn("n_listed", lit(1))


def reconcile_daily_counts(
    spark: SparkSession, output_dir: str, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Count the requests, documents and games that reached each stage of a completed run, by request date.

    Each of the run's outputs is read once.
    """
    requests_df = _request_progress(spark, output_dir)
    games_df = _game_progress(spark, output_dir, first_day, last_day)
    count_columns = ("n_requests", "n_documents", "n_listed", "n_landed", "n_flattened")
    grouped_by_date = requests_df.unionByName(
        games_df, allowMissingColumns=True
    ).groupBy("request_date")
    return grouped_by_date.agg(
        *(sum_or_zero(name).alias(name) for name in count_columns)
    )


def crawl_to_clean_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_year: int = FIRST_SCHEDULE_YEAR,
    first_day: dt.date = FIRST_GAME_DAY,
    last_day: dt.date = LAST_GAME_DAY,
) -> DataFrame:
    """Land, index and flatten schedules and games, then return daily counts for each stage.

    A failed stage is retried once. On restart, completed stages are skipped unless a response log or date range
    they depend on has changed. In that case, landing and flattening rewrite only the affected days.
    """
    output_dir = output_dir or new_temp_path(spark, "crawl-run")
    schedules_df = read_table(spark, data_dir, SCHEDULES.log)
    schedule_hash = _fingerprint_responses(schedules_df)
    game_hash = _fingerprint_responses(read_table(spark, data_dir, GAMES.log))

    def run(name: str, stage: Callable[[], object], *inputs: object) -> None:
        _run_stage(
            spark,
            f"{output_dir}/stages/{name}",
            " ".join(map(str, (schedule_hash, *inputs))),
            stage,
        )

    date_range = (first_day, last_day)
    run("land_schedules", lambda: SCHEDULES.land(schedules_df, output_dir))
    run("publish_index", lambda: publish_index(spark, output_dir))
    run(
        "land_games", lambda: land_indexed_games(spark, data_dir, output_dir), game_hash
    )
    run(
        "flatten_schedules",
        lambda: write_flat_schedules(spark, output_dir, output_dir, start_year),
        start_year,
    )
    run(
        "flatten_games",
        lambda: write_flat_games(spark, output_dir, output_dir, *date_range),
        game_hash,
        *date_range,
    )
    return reconcile_daily_counts(spark, output_dir, *date_range)
