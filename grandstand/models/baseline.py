"""A conservative per-player baseline forecast for each target, and its backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from grandstand.operators.joins import enrich
from grandstand.operators.quantiles import summarize_distribution, value_counts
from grandstand.plans.scores import unpivot_targets, deduplicate_player_days, with_score
from grandstand.sources.schemas import TARGETS
from grandstand.sources.tables import read_table

# Engagement is right-skewed, so shrinking the estimate reduces the error on a typical day.
SHRINKAGE_FACTOR = 0.85
# Train/test split: forecasts are trained on earlier dates and tested from this date onward.
TEST_START_DATE = dt.date(2021, 8, 1)


def _shrunk_level(mean: Column, median: Column) -> Column:
    return SHRINKAGE_FACTOR * (mean + median) / 2


def player_levels(scored_df: DataFrame) -> DataFrame:
    """Compute each player's baseline for every target from scored engagement rows.

    An exact median buffers each group's distinct values, which is safe because a player has at most one per day.
    """
    levels = (
        _shrunk_level(avg(target), F.median(target)).alias(target) for target in TARGETS
    )
    return scored_df.groupBy("player_id").agg(*levels)


def overall_levels(scored_df: DataFrame) -> DataFrame:
    """Return one row (target, n_values, mean_value, median) for each target with non-null values in the scored rows."""
    return summarize_distribution(
        value_counts(unpivot_targets(scored_df), ["target"], "value"),
        ["target"],
        {"median": 0.5},
    )


def player_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's baseline per target: the midpoint of mean and median, scaled by ``SHRINKAGE_FACTOR``."""
    return player_levels(with_score(read_table(spark, data_dir, "engagement")))


def baseline_backtest(
    spark: SparkSession, data_dir: str, test_from: dt.date = TEST_START_DATE
) -> DataFrame:
    """Compute the baseline's MAE and bias over the test period, separately for known and new players.

    A player with no training values for a target falls back to the global baseline.
    """
    engagement_df = read_table(spark, data_dir, "engagement")
    train_df = with_score(engagement_df.filter(col("data_date") < test_from))
    player_baselines_df = player_levels(train_df).select(
        "player_id", struct(*TARGETS).alias("own")
    )
    global_baseline = _shrunk_level(col("mean_value"), col("median")).alias("overall")
    target_structs = [
        struct(
            lit(target).alias("target"),
            col(target).alias("value"),
            col("own")[target].alias("own"),
        )
        for target in TARGETS
    ]
    test_df = deduplicate_player_days(
        engagement_df.filter(col("data_date") >= test_from)
    )
    unpivoted_df = enrich(test_df, player_baselines_df, ["player_id"]).select(
        "n_copies", inline(array(*target_structs))
    )
    weighted_error = (coalesce("own", "overall") - col("value")) * col("n_copies")
    n_values = F.sum("n_copies")
    mae = F.sum(F.abs(weighted_error)) / n_values
    bias = F.sum(weighted_error) / n_values
    return (
        enrich(
            unpivoted_df,
            broadcast(overall_levels(train_df).select("target", global_baseline)),
            ["target"],
        )
        .filter(isnotnull("value"))
        .groupBy("target", isnull("own").alias("is_new"))
        .agg(n_values.alias("n_values"), mae.alias("mae"), bias.alias("bias"))
    )
