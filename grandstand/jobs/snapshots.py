"""Build, incrementally refresh and report on snapshots of the wide table.

A snapshot stores the compact form of the table; ``read_snapshot`` expands it into flat rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    when,
)

from grandstand.functions.calendar import is_in_dates
from grandstand.functions.json_values import parse_objects
from grandstand.functions.numeric import or_zero
from grandstand.operators.aggregates import distinct_days, group_by_each
from grandstand.operators.copies import count_copies
from grandstand.operators.joins import enrich, allow_copartitioned_joins
from grandstand.operators.reshape import flatten_structs
from grandstand.plans.feed import filter_dated_deliveries, entity_table
from grandstand.plans.scores import mean_score, with_score
from grandstand.plans.wide_table import compact_wide_table, spell_out, widen
from grandstand.sources.schemas import DAILY_TABLES, DIMENSION_TABLES
from grandstand.sources.tables import (
    read_parquet_or_empty,
    read_json_table,
    read_table,
    read_tables,
    repartition_for_parsing,
    store,
)
from grandstand.sources.workspace import new_temp_path, materialize

# Wide table columns that the report breaks engagement down by, in grouping sets of correlated columns.
REPORT_DIMENSIONS = (
    ("data_date", "season_part"),
    ("primary_position_name", "roster_team_name"),
    ("game_type", "division_rank_team", "league_rank_team", "runs_scored_team"),
    ("pitching_game_score", "rbi", "strike_outs", "runs_pitching"),
)

WIDE_SNAPSHOT = "wide_snapshot"
FEED_SNAPSHOT = "feed_snapshot"
LOADED_DELIVERIES = "loaded_deliveries"


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot and expand it into the full wide table, including duplicate rows."""
    return spell_out(spark.read.parquet(path))


def aggregate_by_dimension(snapshot: DataFrame) -> DataFrame:
    """Compute the row count and mean engagement for each value of each report dimension in a single scan.

    Rows are pre-aggregated by grouping set, so only the partial aggregates are unpivoted and cast to strings.
    """
    dimensions = [name for grouping_set in REPORT_DIMENSIONS for name in grouping_set]
    n_copies = col("n_copies")
    score = col("target_avg")
    partial_aggregates = (
        flatten_structs(snapshot)
        .groupingSets(REPORT_DIMENSIONS, *dimensions)
        .agg(
            F.sum(n_copies).alias("n_rows"),
            F.sum(when(isnotnull(score), n_copies)).alias("n_scores"),
            F.sum(score * n_copies).alias("score_sum"),
        )
    )
    groups = group_by_each(
        partial_aggregates, dimensions, "dimension", "value", "string"
    )
    return groups.agg(F.sum("n_rows").alias("n_rows"), mean_score())


def engagement_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of the wide table and its mean engagement breakdowns, one partition per report dimension."""
    output_dir = output_dir or new_temp_path(spark, "report")
    with compact_wide_table(spark, data_dir) as compact_df:
        snapshot = store(compact_df, f"{output_dir}/{WIDE_SNAPSHOT}")
    return store(
        aggregate_by_dimension(snapshot),
        f"{output_dir}/breakdowns",
        partition_by="dimension",
    )


def _build_wide_table_from_feed(feed: DataFrame, data_dir: str) -> DataFrame:
    """Build the compact wide table from the feed for a date-partitioned write. Redeliveries are not deduplicated."""
    dimensions = read_tables(feed.sparkSession, data_dir, DIMENSION_TABLES)
    daily_tables = {entity: entity_table(feed, entity) for entity in DAILY_TABLES}
    engagement = count_copies(daily_tables["engagement"])
    rosters = count_copies(daily_tables["rosters"])
    # The score depends only on the row's targets, so compute it after the shuffles and then move it next to them.
    wide_df = with_score(
        widen(engagement, rosters, dimensions | daily_tables, by_day=True)
    )
    leading_columns = [*engagement.columns, "target_avg"]
    return wide_df.select(*leading_columns, *wide_df.drop(*leading_columns).columns)


def update_snapshot(feed: DataFrame, data_dir: str, output_dir: str) -> DataFrame:
    """Rebuild each date partition of the snapshot that has new deliveries, using all deliveries for that day.

    Deliveries are checkpointed after their partitions are written, so an interrupted run is safe to retry. JSON
    payloads for other days are not parsed. Returns each day's n_deliveries and action: added, rebuilt or kept.
    """
    checkpoint_path = f"{output_dir}/{LOADED_DELIVERIES}"
    # An append also commits the completed tasks of an earlier killed append, so the checkpoint can have duplicates.
    loaded = read_parquet_or_empty(
        feed.sparkSession, checkpoint_path, "delivery_id bigint, had_engagement boolean"
    ).distinct()
    deliveries = materialize(
        enrich(
            filter_dated_deliveries(feed).select("delivery_id", "data_date"),
            loaded,
            ["delivery_id"],
        )
    )
    is_new = isnull("had_engagement")
    affected_days = distinct_days(deliveries.filter(is_new), "data_date")
    if affected_days:
        on_affected_day = is_in_dates("feed_date", affected_days, compact=True)
        affected_deliveries = repartition_for_parsing(feed).filter(on_affected_day)
        writer = _build_wide_table_from_feed(
            affected_deliveries, data_dir
        ).write.option("partitionOverwriteMode", "dynamic")
        with allow_copartitioned_joins(feed.sparkSession):
            writer.parquet(
                f"{output_dir}/{FEED_SNAPSHOT}",
                mode="overwrite",
                partitionBy="data_date",
            )
        n_records = or_zero(array_size(parse_objects("engagement_json", "struct<>")))
        # Counting records extracts no fields, so it is too cheap to justify shuffling the payloads again.
        checkpoint_rows = feed.filter(on_affected_day).select(
            "delivery_id", (n_records > 0).alias("had_engagement")
        )
        checkpoint_rows.join(
            deliveries.filter(is_new), "delivery_id", "left_semi"
        ).write.parquet(checkpoint_path, mode="append")
    action = (
        when(count_if("had_engagement") == 0, "added")
        .when(bool_or(is_new), "rebuilt")
        .otherwise("kept")
    )
    return deliveries.groupBy("data_date").agg(
        count("*").alias("n_deliveries"), action.alias("action")
    )


def _count_snapshot_players_by_day(days: DataFrame, output_dir: str) -> DataFrame:
    """Add the feed snapshot's distinct player count to ``days``, dropping days that are not in the snapshot."""
    snapshot = read_parquet_or_empty(
        days.sparkSession,
        f"{output_dir}/{FEED_SNAPSHOT}",
        "player_id bigint, data_date date",
    )
    return (
        snapshot.groupBy("data_date")
        .agg(count_distinct("player_id").alias("n_players"))
        .join(days, "data_date")
    )


def feed_to_wide_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide table for the full feed, partitioned by date, and return its distinct rows with n_copies.

    Deliveries are not deduplicated, so a redelivery doubles its day's box score sums. To count it once, load the
    feed with csv_load and run engagement_report on the result.
    """
    output_dir = output_dir or new_temp_path(spark, "feed-snapshot")
    wide_df = _build_wide_table_from_feed(
        read_json_table(spark, data_dir, "daily_feed"), data_dir
    )
    with allow_copartitioned_joins(spark):
        return flatten_structs(
            store(wide_df, f"{output_dir}/{FEED_SNAPSHOT}", partition_by="data_date")
        )


def wide_snapshot_update(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally update the feed's wide snapshot, rebuilding only the partitions with new deliveries."""
    return _count_snapshot_players_by_day(
        update_snapshot(
            read_table(spark, data_dir, "daily_feed"), data_dir, output_dir
        ),
        output_dir,
    )


def wide_snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stopped_on: dt.date = dt.date(2022, 9, 1),
) -> DataFrame:
    """Build the wide snapshot from the deliveries received before ``stopped_on``, then refresh it with the rest.

    Returns whether the refresh added, rebuilt or kept each date partition.
    """
    output_dir = output_dir or new_temp_path(spark, "snapshot-refresh")
    initial_deliveries = read_table(spark, data_dir, "daily_feed").filter(
        col("received_at").cast("date") < stopped_on
    )
    update_snapshot(initial_deliveries, data_dir, output_dir)
    return wide_snapshot_update(spark, data_dir, output_dir)
