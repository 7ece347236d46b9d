"""Reports on crawl progress and the remaining backlog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    size,
    struct,
    when,
)

from grandstand.functions.calendar import explode_date_range
from grandstand.functions.numeric import or_zero
from grandstand.operators.joins import enrich
from grandstand.operators.reshape import union_by_name
from grandstand.plans.responses import (
    FETCH_ORDER,
    GAME_REQUEST_KEYS,
    SCHEDULE_REQUEST_KEYS,
    is_saved,
    triage_games,
    triage_schedules,
)
from grandstand.plans.schedules import identified_games, listed_games
from grandstand.sources.tables import read_json_table, read_table

# Start of the schedule crawl's date range. The range ends at the latest requested date, not the current date.
CRAWL_START = dt.date(1901, 1, 1)


def find_unfetched_games(
    schedule_responses: DataFrame, game_responses: DataFrame
) -> DataFrame:
    """Return scheduled games that were never requested or for which every attempt failed."""
    attempts = (
        triage_games(game_responses)
        .groupBy(*GAME_REQUEST_KEYS)
        .agg(
            count("*").alias("n_attempts"),
            bool_or(col("outcome") != "failed").alias("settled"),
            max_by("status_code", struct(*FETCH_ORDER)).alias("last_status_code"),
        )
    )
    games = enrich(
        listed_games(schedule_responses).distinct(), attempts, GAME_REQUEST_KEYS
    )
    return games.filter(~col("settled").eqNullSafe(True)).select(
        *GAME_REQUEST_KEYS,
        or_zero("n_attempts").alias("n_attempts"),
        when(isnull("settled"), "never_requested").otherwise("failed").alias("reason"),
        "last_status_code",
    )


def crawl_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses of each crawl by outcome and HTTP status."""
    classifiers = {
        "schedule_responses": triage_schedules,
        "game_responses": triage_games,
    }
    responses = union_by_name(
        classify(read_json_table(spark, data_dir, log)).select(
            lit(log).alias("log"), "outcome", "status_code"
        )
        for log, classify in classifiers.items()
    )
    return responses.groupBy("log", "outcome", "status_code").agg(
        count("*").alias("n_responses")
    )


def _read_last_requested_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schedule_responses").agg(
        F.max("request_date").alias("last_day")
    )


def crawl_calendar(
    spark: SparkSession, data_dir: str, first_day: dt.date = CRAWL_START
) -> DataFrame:
    """Count responses, documents and scheduled games for every date in the crawl range, including empty dates."""
    saved_response = when(
        is_saved(), struct(*FETCH_ORDER, size(identified_games()).alias("n_games"))
    )
    daily_counts = (
        triage_schedules(read_json_table(spark, data_dir, "schedule_responses"))
        .groupBy(*SCHEDULE_REQUEST_KEYS)
        .agg(
            count("*").alias("n_responses"),
            F.max(saved_response)["n_games"].alias("n_games"),
        )
        .groupBy("request_date")
        .agg(
            F.sum("n_responses").alias("n_responses"),
            count("n_games").alias("n_documents"),
            F.sum("n_games").alias("n_games"),
        )
    )
    date_spine = explode_date_range(lit(first_day), col("last_day")).alias(
        "request_date"
    )
    return enrich(
        _read_last_requested_day(spark, data_dir).select(date_spine),
        daily_counts,
        ["request_date"],
    ).fillna(0)


def schedule_crawl_gaps(
    spark: SparkSession, data_dir: str, first_day: dt.date = CRAWL_START
) -> DataFrame:
    """Return each league's missing schedule date ranges, with the number of days attempted without success.

    Gaps are derived from the completed dates on either side, so cost scales with the number of requested dates
    rather than the length of the range. The day before ``first_day`` is a completed sentinel that marks the
    start of each league's first gap.
    """
    request_date = col("request_date")
    is_done = col("done")
    sentinel_date = lit(first_day - dt.timedelta(days=1))
    response = struct(
        greatest(request_date, sentinel_date).alias("request_date"),
        is_saved().alias("done"),
    )
    sentinel = struct(sentinel_date.alias("request_date"), lit(True).alias("done"))
    daily_status = (
        triage_schedules(read_json_table(spark, data_dir, "schedule_responses"))
        .select("league_id", inline(array(response, sentinel)))
        .groupBy(*SCHEDULE_REQUEST_KEYS)
        .agg(bool_or(is_done).alias("done"))
    )
    window = Window.partitionBy("league_id")
    intervals = (
        daily_status.withColumn(
            "last_done",
            F.max(when(is_done, request_date)).over(window.orderBy(request_date)),
        )
        .groupBy("league_id", "last_done")
        .agg(count_if(~is_done).alias("n_tried"))
        .withColumn("next_done", lead("last_done").over(window.orderBy("last_done")))
    )
    start = date_add("last_done", 1)
    end = coalesce(
        date_sub("next_done", 1), _read_last_requested_day(spark, data_dir).scalar()
    )
    n_days = (datediff(end, start) + 1).cast("bigint")
    gaps = intervals.filter(start <= end)
    return gaps.select(
        "league_id",
        start.alias("gap_start"),
        end.alias("gap_end"),
        n_days.alias("n_days"),
        "n_tried",
    )
