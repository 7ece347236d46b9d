"""Compute and aggregate the engagement score.

A row's score, target_avg, is the mean of its non-null targets. Score totals are pre-aggregated counts and
sums. Reports join these totals rather than raw rows, so a heavily duplicated row becomes one row with a
large weight, and duplicates on both sides of a join multiply the totals instead of fanning out rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, try_divide

from grandstand.functions.numeric import nan_to_null, row_mean
from grandstand.operators.copies import gather_by
from grandstand.sources.schemas import TARGETS

PLAYER_DAY_KEYS = ["data_date", "player_id"]
# Joining in this key order leaves rows sorted by player and date for a downstream window or join by player.
PLAYER_FIRST_KEYS = ["player_id", "data_date"]
SCORE_TOTAL_COLUMNS = ("n_rows", "n_scores", "score_sum", "n_target1")


def with_score(engagement: DataFrame) -> DataFrame:
    """Replace NaN targets with null and add the score as target_avg."""
    cleaned = engagement.withColumns(
        {target: nan_to_null(target) for target in TARGETS}
    )
    return cleaned.withColumn("target_avg", row_mean(TARGETS))


def _aggregate_player_days(df: DataFrame, n_copies: Column) -> DataFrame:
    targets = (F.max(target).alias(target) for target in TARGETS)
    return with_score(
        df.groupBy(*PLAYER_DAY_KEYS).agg(*targets, n_copies.alias("n_copies"))
    )


def deduplicate_player_days(engagement: DataFrame) -> DataFrame:
    """Deduplicate by player and day, returning each target's maximum, the row count as n_copies, and the score."""
    return _aggregate_player_days(engagement, count("*"))


def deduplicate_days_by_player(engagement: DataFrame) -> DataFrame:
    """Deduplicate a stored table like ``deduplicate_player_days``, with the result partitioned by player."""
    return _aggregate_player_days(gather_by(engagement, "player_id"), F.sum("n_copies"))


def compute_player_day_scores(engagement: DataFrame) -> DataFrame:
    """Return one score per player and day, taking the maximum across duplicates."""
    return (
        with_score(engagement)
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(F.max("target_avg").alias("target_avg"))
    )


def compute_target_means(engagement: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the mean of each target and of the score per key, over all rows."""
    return (
        with_score(engagement)
        .groupBy(*keys)
        .agg(*(avg(name).alias(name) for name in (*TARGETS, "target_avg")))
    )


def unpivot_targets(df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the four target columns into (keys, target, value) rows, dropping null values."""
    return df.unpivot(list(keys), list(TARGETS), "target", "value").filter(
        isnotnull("value")
    )


def aggregate_score_totals(engagement: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count, non-null score count, score sum and non-null target1 count per key."""
    measures = (count("*"), count("target_avg"), F.sum("target_avg"), count("target1"))
    return (
        with_score(engagement)
        .groupBy(*keys)
        .agg(
            *(
                measure.alias(name)
                for name, measure in zip(SCORE_TOTAL_COLUMNS, measures)
            )
        )
    )


def scale_score_totals(totals: DataFrame, weight_column: str) -> DataFrame:
    """Multiply the score totals by ``weight_column``, then drop that column."""
    return totals.withColumns(
        {name: col(name) * col(weight_column) for name in SCORE_TOTAL_COLUMNS}
    ).drop(weight_column)


def sum_score_totals() -> list[Column]:
    """Return aggregate expressions that sum each score total column."""
    return [F.sum(name).alias(name) for name in SCORE_TOTAL_COLUMNS]


def mean_score() -> Column:
    """Return an aggregate expression that computes the mean score from score totals, aliased as target_avg."""
    return try_divide(F.sum("score_sum"), F.sum("n_scores")).alias("target_avg")
