"""Cluster players into segments with similar engagement profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, log1p

from grandstand.operators.clustering import assign_clusters
from grandstand.plans.scores import compute_target_means
from grandstand.sources.schemas import TARGETS
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import materialize

LEVEL_COLUMNS = ("level1", "level2", "level3", "level4")
N_SEGMENTS = 5


def player_segments(
    spark: SparkSession, data_dir: str, count: int = N_SEGMENTS
) -> DataFrame:
    """Assign each player to a segment, numbered from lowest engagement (1) to highest.

    Profiles use log1p of each target's mean so that a few outliers do not dominate the clusters.
    Players missing a target are excluded. Use ``segment_centres`` for each segment's centroid and size.
    """
    means_df = compute_target_means(
        read_table(spark, data_dir, "engagement"), "player_id"
    )
    profiles_df = means_df.select(
        "player_id",
        *(log1p(target).alias(level) for target, level in zip(TARGETS, LEVEL_COLUMNS)),
    )
    return assign_clusters(
        materialize(profiles_df.dropna()), LEVEL_COLUMNS, "player_id", count, "segment"
    )


def segment_centres(
    spark: SparkSession, data_dir: str, count: int = N_SEGMENTS
) -> DataFrame:
    """Return the size and centroid of each player segment."""
    by_segment = player_segments(spark, data_dir, count).groupBy("segment")
    return by_segment.agg(
        F.count("*").alias("n_players"),
        *(avg(level).alias(level) for level in LEVEL_COLUMNS),
    )
