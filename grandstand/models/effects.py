"""A two-way fixed effects model (score = player effect + day effect), fitted by alternating means."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from grandstand.plans.scores import PLAYER_DAY_KEYS, aggregate_score_totals
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import materialize

ITERATIONS = 10


class Effects(NamedTuple):
    """Fitted player and day effects."""

    players: DataFrame
    days: DataFrame


def _residual_sum(effect_col: str) -> Column:
    return col("score_sum") - col("n_scores") * col(effect_col)


def _estimate_effect(
    totals_df: DataFrame, key: str, other_effect_col: str, output_col: str
) -> DataFrame:
    n_scores = F.sum("n_scores")
    effect = (F.sum(_residual_sum(other_effect_col)) / n_scores).alias(output_col)
    return totals_df.groupBy(key).agg(
        n_scores.alias("n_rows"),
        (F.sum("score_sum") / n_scores).alias("raw_mean"),
        effect,
    )


def fit_effects(engagement_df: DataFrame, iterations: int = ITERATIONS) -> Effects:
    """Alternately update the player effects, then the day effects, to the mean residual given the other.

    Scores are partitioned by player once. Each iteration then shuffles only per-day sums and
    broadcasts one effect per day, regardless of the number of players.
    """
    if iterations < 1:
        raise ValueError("A fit takes at least one iteration.")
    totals_df = (
        aggregate_score_totals(engagement_df, *PLAYER_DAY_KEYS)
        .filter(col("n_scores") > 0)
        .select(*PLAYER_DAY_KEYS, "n_scores", "score_sum")
        .repartition("player_id")
        .sortWithinPartitions("player_id")
        .persist()
    )
    player_window = Window.partitionBy("player_id")
    player_effect = F.sum(_residual_sum("day_effect")).over(player_window) / F.sum(
        "n_scores"
    ).over(player_window)
    try:
        effects_df = totals_df.withColumn("day_effect", lit(0.0))
        for _ in range(iterations):
            players_df = _estimate_effect(
                effects_df, "player_id", "day_effect", "adjusted_level"
            )
            days_df = materialize(
                _estimate_effect(
                    effects_df.withColumn("level", player_effect),
                    "data_date",
                    "level",
                    "day_effect",
                )
            )
            effects_df = totals_df.join(
                broadcast(days_df.select("data_date", "day_effect")), "data_date"
            )
        return Effects(materialize(players_df), days_df)
    finally:
        totals_df.unpersist()


def player_day_effects(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each player's engagement level, adjusted for the seasonality of the days they were observed on.

    Use ``day_effects`` for the day effects, or ``fit_effects`` for both.
    """
    return fit_effects(read_table(spark, data_dir, "engagement"), iterations).players


def day_effects(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each day's additive effect on engagement, controlling for the players observed that day."""
    return fit_effects(read_table(spark, data_dir, "engagement"), iterations).days
