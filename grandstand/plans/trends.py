"""Reports on engagement over time, across all players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, quarter

from grandstand.operators.aggregates import group_by_non_null_keys
from grandstand.operators.correlation import correlation_matrix
from grandstand.plans.scores import (
    mean_score,
    aggregate_score_totals,
    compute_target_means,
)
from grandstand.plans.seasons import with_calendar
from grandstand.sources.schemas import TARGETS
from grandstand.sources.tables import read_table


def daily_target_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily means of the four engagement targets and of the score."""
    return compute_target_means(read_table(spark, data_dir, "engagement"), "data_date")


def monthly_target_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means of the four targets by month of the year, across all years, to show seasonality."""
    calendar_keys = (
        month("data_date").alias("month"),
        quarter("data_date").alias("quarter"),
    )
    return compute_target_means(
        read_table(spark, data_dir, "engagement"), *calendar_keys
    ).drop("target_avg")


def target_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations between the daily means of the targets and the score, for every ordered pair."""
    matrix = correlation_matrix(
        daily_target_means(spark, data_dir), [*TARGETS, "target_avg"]
    )
    return matrix.withColumnRenamed("n_pairs", "n_days")


def season_part_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean engagement for each part of the season, across all years."""
    daily_totals = aggregate_score_totals(
        read_table(spark, data_dir, "engagement"), "data_date"
    )
    return group_by_non_null_keys(
        with_calendar(daily_totals, read_table(spark, data_dir, "seasons")),
        "season_part",
    ).agg(mean_score())
