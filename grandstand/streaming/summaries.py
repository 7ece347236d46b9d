"""Streaming jobs that maintain means and team records, handling duplicates, corrections and late-arriving matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    trunc,
    year,
)

from grandstand.functions.calendar import month_start
from grandstand.functions.numeric import sum_or_zero
from grandstand.operators.aggregates import distinct_days, latest_per_key
from grandstand.plans.feed import (
    DELIVERY_ORDER,
    find_delivery_errors,
    extract_entity_records,
    parse_deliveries,
    is_valid_record,
)
from grandstand.plans.rosters import count_roster_listings
from grandstand.plans.scores import (
    PLAYER_DAY_KEYS,
    mean_score,
    compute_player_day_scores,
)
from grandstand.plans.team_results import TEAM_GAME, game_sides
from grandstand.sources.schemas import TARGETS, to_ddl
from grandstand.sources.stored_table import PartitionedTable
from grandstand.sources.tables import (
    read_parquet_or_empty,
    read_table,
    repartition_for_parsing,
    store,
    stream_table,
)
from grandstand.sources.workspace import new_temp_path, materialize, materialize_columns
from grandstand.streaming.runner import AVAILABLE_NOW, Pace, run_stream, quarantine_rows

_TEAM_DAY_KEYS = ["data_date", "team_id"]
_TEAM_RECORD_COLUMNS = (
    "n_games",
    "wins",
    "losses",
    "runs_scored",
    "runs_allowed",
    "hits",
)


def _build_table_for(
    df: DataFrame, table_dir: str, keys: Sequence[str], period: str
) -> PartitionedTable:
    """Build a table with the schema of ``df``, partitioned by the ``period`` of its first key."""
    return PartitionedTable(
        df.sparkSession,
        table_dir,
        dict(df.dtypes),
        keys,
        dated_by=keys[0],
        period=period,
    )


def _upsert_and_materialize(
    df: DataFrame, table_dir: str, keys: Sequence[str], period: str
) -> DataFrame:
    """Upsert ``df`` into the table at ``table_dir`` and return the affected partitions with their lineage truncated.

    The table materializes updates itself but returns its initial write with the lineage intact, including any joins.
    """
    table = _build_table_for(df, table_dir, keys, period)
    return table.upsert(df if table.created else materialize_columns(df))


def stream_feed_daily_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the daily target means as deliveries arrive. Corrections replace the earlier records."""
    job_dir = f"{output_dir or new_temp_path(spark, 'stream')}/feed_daily_means"
    schema = {
        "data_date": "date",
        "n_players": "bigint",
        **dict.fromkeys(TARGETS, "double"),
    }
    table = PartitionedTable(
        spark, job_dir, schema, ["data_date"], dated_by="data_date", period="year"
    )

    def get_latest_records(records_df: DataFrame) -> DataFrame:
        return latest_per_key(records_df, PLAYER_DAY_KEYS, DELIVERY_ORDER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = store(
            parse_deliveries(repartition_for_parsing(batch_df), ["engagement"]),
            f"{job_dir}/last_parsed",
        )
        quarantine_rows(
            find_delivery_errors(deliveries_df, ["engagement"]), job_dir, batch_id
        )
        records_df = get_latest_records(
            extract_entity_records(deliveries_df, "engagement").filter(
                is_valid_record("engagement")
            )
        )
        merged_df = _build_table_for(
            records_df, f"{job_dir}/records", PLAYER_DAY_KEYS, "day"
        ).merge(records_df, get_latest_records)
        means = (avg(target).alias(target) for target in TARGETS)
        table.upsert(
            merged_df.groupBy("data_date").agg(count("*").alias("n_players"), *means)
        )

    feed_df = stream_table(spark, data_dir, "daily_feed", pace.files_per_batch)
    run_stream(
        feed_df.select("delivery_id", "feed_date", "received_at", "engagement_json"),
        job_dir,
        pace,
        process_batch,
    )
    return table.read()


def stream_team_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each team's monthly mean engagement. A player-day counts once for each team whose roster lists it."""
    job_dir = f"{output_dir or new_temp_path(spark, 'stream')}/team_engagement"
    schema = {
        "team_id": "bigint",
        "month_start": "date",
        "n_rows": "bigint",
        "target_avg": "double",
    }
    table = PartitionedTable(
        spark,
        job_dir,
        schema,
        ["team_id", "month_start"],
        dated_by="month_start",
        period="year",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_date, max_date = batch_df.agg(
            F.min("data_date"), F.max("data_date")
        ).first()
        rosters_df = read_table(spark, data_dir, "rosters").filter(
            col("data_date").between(min_date, max_date)
        )
        roster_scores_df = (
            compute_player_day_scores(batch_df)
            .join(count_roster_listings(rosters_df), PLAYER_DAY_KEYS)
            .select(*PLAYER_DAY_KEYS, "team_id", "target_avg")
        )
        merged_scores_df = _upsert_and_materialize(
            roster_scores_df, f"{job_dir}/listed", [*PLAYER_DAY_KEYS, "team_id"], "day"
        )
        daily_df = merged_scores_df.groupBy(*_TEAM_DAY_KEYS).agg(
            count("*").alias("n_rows"),
            count("target_avg").alias("n_scores"),
            F.sum("target_avg").alias("score_sum"),
        )
        merged_daily_df = _upsert_and_materialize(
            daily_df, f"{job_dir}/days", _TEAM_DAY_KEYS, "month"
        )
        by_team_month = merged_daily_df.groupBy("team_id", month_start("data_date"))
        table.upsert(by_team_month.agg(F.sum("n_rows").alias("n_rows"), mean_score()))

    run_stream(
        stream_table(spark, data_dir, "engagement", pace.files_per_batch),
        job_dir,
        pace,
        process_batch,
    )
    return table.read()


def _aggregate_daily_records(join_state_df: DataFrame) -> DataFrame:
    """Join the deduplicated team game results to the deduplicated box scores, and aggregate per team and day."""
    team_games_df = join_state_df.filter(isnotnull("is_home_team")).drop("hits")
    box_scores_df = join_state_df.filter(isnull("is_home_team")).select(
        *TEAM_GAME, "hits"
    )
    totals = (
        count("*"),
        count_if("team_winner"),
        count_if("opp_winner"),
        F.sum("team_score"),
        F.sum("opp_score"),
        sum_or_zero("hits"),
    )
    by_team_day = team_games_df.join(box_scores_df, TEAM_GAME).groupBy(*_TEAM_DAY_KEYS)
    return by_team_day.agg(
        *(total.alias(name) for name, total in zip(_TEAM_RECORD_COLUMNS, totals))
    )


def _roll_up_records(records_df: DataFrame, period: str) -> DataFrame:
    """Sum the records per team and period, setting ``data_date`` to the first day of the period."""
    by_team_period = records_df.groupBy(
        trunc("data_date", period).alias("data_date"), "team_id"
    )
    return by_team_period.agg(
        *(F.sum(name).alias(name) for name in _TEAM_RECORD_COLUMNS)
    )


def stream_team_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join games to their team box scores, regardless of arrival order, and maintain each team's yearly record.

    Daily and monthly records are also stored, so that a micro-batch re-joins only the games of the affected days.
    """
    job_dir = f"{output_dir or new_temp_path(spark, 'stream')}/team_results"
    schema = {
        "team_id": "bigint",
        "year": "int",
        **dict.fromkeys(_TEAM_RECORD_COLUMNS, "bigint"),
    }
    team_games_df = game_sides(
        stream_table(spark, data_dir, "games", pace.files_per_batch)
    )
    box_scores_df = stream_table(
        spark, data_dir, "team_box_scores", pace.files_per_batch
    ).select(*TEAM_GAME, "hits")
    outcome_cols = (
        "is_home_team",
        "team_score",
        "opp_score",
        "team_winner",
        "opp_winner",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        join_state_table = _build_table_for(
            batch_df, f"{job_dir}/halves", batch_df.columns, "day"
        )
        daily_df = _aggregate_daily_records(
            join_state_table.merge(batch_df.distinct(), lambda df: df.distinct())
        )
        monthly_df = _roll_up_records(
            _build_table_for(
                daily_df, f"{job_dir}/days", _TEAM_DAY_KEYS, "month"
            ).upsert(daily_df),
            "month",
        )
        merged_monthly_df = _build_table_for(
            monthly_df, f"{job_dir}/months", _TEAM_DAY_KEYS, "year"
        ).upsert(monthly_df)
        yearly_df = materialize(
            _roll_up_records(merged_monthly_df, "year").withColumn(
                "year", year("data_date")
            )
        )
        for year_start in distinct_days(yearly_df, "data_date"):
            store(
                yearly_df.filter(col("year") == year_start.year).select(*schema),
                f"{job_dir}/rows/year={year_start.year}",
            )

    run_stream(
        team_games_df.select(*TEAM_GAME, *outcome_cols).unionByName(
            box_scores_df, allowMissingColumns=True
        ),
        job_dir,
        pace,
        process_batch,
    )
    return read_parquet_or_empty(spark, f"{job_dir}/rows", to_ddl(schema)).select(
        *schema
    )
