"""Streaming jobs that maintain one row of current state per player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    col,
    collect_list,
    date_add,
    expr,
    inline_outer,
    isnotnull,
    length,
    lit,
    struct,
    transform,
    trunc,
    unix_date,
    when,
)

from grandstand.operators.aggregates import nulls_last
from grandstand.sources.stored_table import PartitionedTable
from grandstand.sources.tables import stream_table
from grandstand.sources.workspace import new_temp_path
from grandstand.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def _day_bit(date_col: str) -> Column:
    return expr(f"shiftleft(1L, day({date_col}) - 1)")


def _last_day(day_bitmap: Column) -> Column:
    """Return the latest date in ``month`` whose bit is set, or null if no bit is set."""
    return when(day_bitmap != 0, date_add("month", length(F.bin(day_bitmap)) - 1))


def _merge_idle_states(partial_states: DataFrame) -> DataFrame:
    """Merge partial states into one row per player. ``idle_months`` has a bit per day with data after the last game."""
    max_dates = [F.max(name).alias(name) for name in ("last_date", "last_game_date")]
    players_df = (
        partial_states.select(
            "player_id", "last_date", "last_game_date", inline_outer("idle_months")
        )
        .groupBy("player_id", "month")
        .agg(*max_dates, bit_or("days").alias("days"))
        .groupBy("player_id")
        .agg(*max_dates, collect_list(struct("month", "days")).alias("idle_months"))
    )

    def keep_days_after_last_game(entry: Column) -> Column:
        month = entry["month"]
        game_month = trunc("last_game_date", "month")
        idle_mask = when(month < game_month, 0).when(
            month == game_month, -2 * _day_bit("last_game_date")
        )
        return entry.withField(
            "days", entry["days"].bitwiseAND(idle_mask.otherwise(-1))
        )

    idle_months = F.filter(
        transform("idle_months", keep_days_after_last_game),
        lambda entry: entry["days"] != 0,
    )
    n_idle_days = aggregate(
        "idle_months", lit(0), lambda acc, entry: acc + bit_count(entry["days"])
    )
    return players_df.withColumn("idle_months", idle_months).withColumn(
        "days_since_last_game", n_idle_days
    )


def stream_player_idle_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each player's last game date and the number of days with data since then.

    A game counts only once its date also has an engagement row, and either may arrive first. The state is
    therefore two day bitmaps per player and month, and a new day updates only the bitmaps of its month.
    """
    job_dir = f"{output_dir or new_temp_path(spark, 'stream')}/player_idle_state"
    engagement_df = stream_table(spark, data_dir, "engagement", pace.files_per_batch)
    box_scores_df = stream_table(
        spark, data_dir, "player_box_scores", pace.files_per_batch
    ).filter(isnotnull("team_id"))
    month = trunc("data_date", "month").alias("month")
    day_bit = _day_bit("data_date")
    monthly_states_df = (
        engagement_df.select("player_id", month, day_bit.alias("days"))
        .unionByName(
            box_scores_df.select("player_id", month, day_bit.alias("game_days")),
            allowMissingColumns=True,
        )
        .groupBy("player_id", "month")
        .agg(bit_or("days").alias("days"), bit_or("game_days").alias("game_days"))
        .filter(isnotnull("days"))
        .select(
            "player_id",
            _last_day(col("days")).alias("last_date"),
            _last_day(col("days").bitwiseAND(col("game_days"))).alias("last_game_date"),
            array(struct("month", "days")).alias("idle_months"),
        )
    )
    schema = dict(monthly_states_df.dtypes) | {"days_since_last_game": "int"}
    table = PartitionedTable(
        spark, job_dir, schema, ["player_id"], dated_by="last_date"
    )
    run_stream(
        monthly_states_df,
        job_dir,
        pace,
        lambda batch_df, _: table.merge(
            _merge_idle_states(batch_df), _merge_idle_states
        ),
    )
    return table.read().drop("idle_months")


def stream_current_roster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each player's latest team and roster status. Same-day ties go to the lowest team ID, then status."""
    job_dir = f"{output_dir or new_temp_path(spark, 'stream')}/current_roster"
    roster_cols = ("team_id", "status_code", "status")
    latest_entry = F.min(nulls_last(-unix_date("data_date"), *roster_cols))
    players_df = (
        stream_table(spark, data_dir, "rosters", pace.files_per_batch)
        .groupBy("player_id")
        .agg(
            F.min("data_date").alias("first_date"),
            F.max("data_date").alias("data_date"),
            *(latest_entry[name].alias(name) for name in roster_cols),
        )
    )
    table = PartitionedTable(
        spark, job_dir, dict(players_df.dtypes), ["player_id"], dated_by="data_date"
    )
    run_stream(players_df, job_dir, pace, lambda batch_df, _: table.upsert(batch_df))
    return table.read()
