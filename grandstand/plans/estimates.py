"""Approximate reports computed in a single pass with fixed-size sketches and a small, documented error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode_outer,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from grandstand.operators.aggregates import group_by_non_null_keys
from grandstand.operators.profiling import SKETCH_BITS, column_cardinality
from grandstand.operators.reshape import union_by_name
from grandstand.plans.players import POSITION, engagement_with_player
from grandstand.plans.scores import with_score
from grandstand.sources.tables import read_with_inferred_schemas, read_table

LARGE_TABLES = ("engagement", "rosters", "player_box_scores", "standings")
PERCENTILES = (25, 50, 75, 95, 99)
# A quantile's rank error is at most the group size divided by this value.
RANK_ACCURACY = 2000


def approx_team_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct rostered players per team and across all teams, by year and overall.

    Builds one HyperLogLog sketch per team and year, then merges the sketches for the coarser levels.
    """
    rosters = read_table(spark, data_dir, "rosters").withColumn(
        "year", year("data_date")
    )
    sketches = group_by_non_null_keys(rosters, "team_id", "year").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("player_id", SKETCH_BITS).alias("players"),
    )
    cube = sketches.cube("team_id", "year").agg(
        get(lit(["team_year", "team", "year", "all"]), grouping_id().cast("int")).alias(
            "level"
        ),
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("players")).alias("n_players"),
    )
    return cube.select("level", "team_id", "year", "n_rows", "n_players")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of daily scores per position and year."""
    scores = with_score(engagement_with_player(spark, data_dir, POSITION))
    non_null_scores = scores.filter(isnotnull("target_avg")).withColumn(
        "year", year("data_date")
    )
    quantile_values = percentile_approx(
        "target_avg", [percent / 100 for percent in PERCENTILES], RANK_ACCURACY
    )
    group_quantiles = group_by_non_null_keys(non_null_scores, POSITION, "year").agg(
        count("*").alias("n_rows"),
        map_from_arrays(lit(list(PERCENTILES)), quantile_values).alias("quantiles"),
    )
    exploded = group_quantiles.select(
        "*", explode_outer("quantiles").alias("percent", "value")
    )
    return exploded.select(POSITION, "year", "percent", "n_rows", "value")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column of the large tables."""
    return union_by_name(
        column_cardinality(df).select(lit(table_name).alias("table_name"), "*")
        for table_name, df in read_with_inferred_schemas(
            spark, data_dir, LARGE_TABLES
        ).items()
    )
