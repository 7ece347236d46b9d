"""Reports on the autocorrelation of player engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grandstand.functions.numeric import or_zero
from grandstand.operators.correlation import autocorrelation
from grandstand.operators.distributions import histogram
from grandstand.operators.joins import enrich
from grandstand.operators.quantiles import summarize_distribution, value_counts
from grandstand.operators.reshape import create_label_df
from grandstand.plans.scores import compute_player_day_scores
from grandstand.sources.tables import read_table

MAX_LAG = 30


def player_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG
) -> DataFrame:
    """Return each player's score autocorrelation at lags 0 to ``max_lag``, measured in days with data.

    The result is null with fewer than two pairs of scores or if either series is constant.
    """
    daily_scores = compute_player_day_scores(read_table(spark, data_dir, "engagement"))
    correlations = autocorrelation(
        daily_scores, "player_id", "data_date", "target_avg", max_lag
    )
    return correlations.withColumnRenamed("r", "autocorrelation")


def autocorrelation_histogram(
    spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG
) -> DataFrame:
    """Count players per autocorrelation bin (width 0.1, from -1 to 1) at lags 1 to ``max_lag``."""
    correlations = player_autocorrelation(spark, data_dir, max_lag)
    lags = create_label_df(spark, "lag", range(1, max_lag + 1))
    bin_counts = histogram(
        correlations, lags, "autocorrelation", low=-1, high=1, bins=20
    )
    return bin_counts.withColumnRenamed("n_values", "n_players")


def autocorrelation_by_lag(
    spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG
) -> DataFrame:
    """Return the mean and exact median of the players' autocorrelations at each lag."""
    counts = value_counts(
        player_autocorrelation(spark, data_dir, max_lag), ["lag"], "autocorrelation"
    )
    summary = summarize_distribution(counts, ["lag"], {"median_r": 0.5})
    return enrich(
        create_label_df(spark, "lag", range(max_lag + 1)), summary, ["lag"]
    ).select(
        "lag",
        or_zero("n_values").alias("n_players"),
        col("mean_value").alias("mean_r"),
        "median_r",
    )
