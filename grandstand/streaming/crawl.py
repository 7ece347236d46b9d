"""Streaming jobs over the crawl logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, hour, posexplode, size, when

from grandstand.functions.json_values import get_variant_array
from grandstand.functions.numeric import row_sum
from grandstand.operators.aggregates import latest_per_key
from grandstand.plans.game_documents import LINEUPS, game_labels
from grandstand.plans.responses import (
    FETCH_ORDER,
    GAME_REQUEST_KEYS,
    is_saved,
    triage_games,
    triage_schedules,
)
from grandstand.plans.schedules import identified_games
from grandstand.sources.stored_table import PartitionedTable
from grandstand.sources.tables import stream_table
from grandstand.sources.workspace import new_temp_path
from grandstand.streaming.runner import AVAILABLE_NOW, Pace, run_stream, quarantine_rows


def stream_game_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a flattened row for each game's latest document, and quarantine failed and invalid responses."""
    job_dir = f"{output_dir or new_temp_path(spark, 'stream')}/game_landing"
    label_cols = ("game_status", "team_id", "team_name")
    n_lineup_slots = row_sum(
        size(get_variant_array(col("document"), name)) for name in LINEUPS
    ).alias("n_lineup_slots")
    diagnostic_cols = ("outcome", "status_code", "body")
    responses_df = (
        triage_games(
            stream_table(spark, data_dir, "game_responses", pace.files_per_batch)
        )
        .withColumn("body", when(~is_saved(), col("body")))
        .select(
            *GAME_REQUEST_KEYS,
            *FETCH_ORDER,
            *game_labels(*label_cols),
            n_lineup_slots,
            *diagnostic_cols,
        )
    )
    table = PartitionedTable(
        spark,
        job_dir,
        dict(responses_df.drop(*diagnostic_cols).dtypes),
        GAME_REQUEST_KEYS,
        dated_by="request_date",
    )

    def get_latest_games(games_df: DataFrame) -> DataFrame:
        return latest_per_key(games_df, GAME_REQUEST_KEYS, FETCH_ORDER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_rows(
            batch_df.filter(~is_saved()).select(
                *GAME_REQUEST_KEYS, *FETCH_ORDER, *diagnostic_cols
            ),
            job_dir,
            batch_id,
        )
        table.merge(
            get_latest_games(batch_df.filter(is_saved()).drop(*diagnostic_cols)),
            get_latest_games,
        )

    run_stream(responses_df, job_dir, pace, process_batch)
    return table.read().drop("fetched_at")


def stream_schedule_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each scheduled game's state and score, from the latest response for the latest date that lists it."""
    job_dir = f"{output_dir or new_temp_path(spark, 'stream')}/schedule_games"
    fields = ("game_state", "home_score", "away_score")
    order_cols = ("request_date", *FETCH_ORDER, "position")
    entries_df = (
        triage_schedules(
            stream_table(spark, data_dir, "schedule_responses", pace.files_per_batch)
        )
        .select(
            "request_date",
            *FETCH_ORDER,
            posexplode(identified_games(*fields)).alias("position", "game"),
        )
        .select("game.game_pk", *order_cols, *(f"game.{name}" for name in fields))
    )
    table = PartitionedTable(
        spark, job_dir, dict(entries_df.dtypes), ["game_pk"], dated_by="request_date"
    )

    def get_latest_games(games_df: DataFrame) -> DataFrame:
        return latest_per_key(games_df, ["game_pk"], order_cols)

    run_stream(
        entries_df,
        job_dir,
        pace,
        lambda batch_df, _: table.merge(get_latest_games(batch_df), get_latest_games),
    )
    return table.read().drop("fetched_at", "position")


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the game crawl's saved, invalid and failed response counts and its failure rate per clock hour."""
    job_dir = f"{output_dir or new_temp_path(spark, 'stream')}/fetch_health"
    counts = {
        outcome: count_if(col("outcome") == outcome)
        for outcome in ("saved", "invalid", "failed")
    }
    hourly_df = (
        triage_games(
            stream_table(spark, data_dir, "game_responses", pace.files_per_batch)
        )
        .groupBy(
            col("fetched_at").cast("date").alias("fetch_date"),
            hour("fetched_at").alias("fetch_hour"),
        )
        .agg(
            *(count.alias(f"n_{outcome}") for outcome, count in counts.items()),
            (counts["failed"] / F.count("*")).alias("failure_rate"),
        )
    )
    table = PartitionedTable(
        spark,
        job_dir,
        dict(hourly_df.dtypes),
        ["fetch_date", "fetch_hour"],
        "fetch_date",
        period="year",
    )
    run_stream(hourly_df, job_dir, pace, lambda batch_df, _: table.upsert(batch_df))
    return table.read()
