"""Deterministic k-means: the same points always produce the same clusters.

Clusters are initialized as equal-sized bands ordered by coordinate sum. Each iteration reduces the squared
error, so the result is never worse than the initial assignment. An iteration runs one aggregation and
collects only one row per (old, new) cluster pair to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, get, lit, struct

from grandstand.functions.numeric import row_sum
from grandstand.operators.sequences import with_global_row_number

# Stop iterating when at most this fraction of the points would be reassigned.
CONVERGENCE_THRESHOLD = 0.01
# Points within this squared distance of each other differ by rounding error only.
SQUARED_DISTANCE_TOLERANCE = 1e-20

Centres = list[list[float]]


def assign_clusters(
    points: DataFrame, columns: Sequence[str], key: str, k: int, output_col: str
) -> DataFrame:
    """Add each point's cluster label, numbered from 1 in ascending order of the centre's coordinate sum.

    Materialize ``points`` first. All k clusters are used if there are at least k distinct points.
    """
    n_points = points.count()
    if not n_points:
        return points.withColumn(output_col, lit(1))
    initialized = _with_initial_cluster(points, columns, key, k, n_points)
    _, centres = _update_centres(initialized, columns, col("band"), col("band"))
    current = None
    while True:
        nearest = _nearest_centre(columns, centres)["cluster"]
        n_reassigned, means = _update_centres(
            points, columns, nearest if current is None else current, nearest
        )
        if current is not None and n_reassigned <= CONVERGENCE_THRESHOLD * n_points:
            labels = np.argsort(np.argsort(np.sum(centres, axis=1), kind="stable")) + 1
            return points.withColumn(output_col, get(lit(labels.tolist()), current))
        reseeded = _reseed_empty_clusters(points, columns, means, k)
        # Assignments are comparable between iterations only if no cluster was dropped or added.
        current = nearest if len(centres) == len(means) == len(reseeded) else None
        centres = reseeded


def _with_initial_cluster(
    points: DataFrame, columns: Sequence[str], key: str, k: int, n_points: int
) -> DataFrame:
    """Split the points into k equal-sized bands by coordinate sum; earlier bands take the remainder."""
    ordered = with_global_row_number(
        points.withColumn("height", row_sum(map(col, columns))),
        ["height", key],
        "place",
    )
    band_size, remainder = divmod(n_points, k)
    upper_bounds = [band * band_size + min(band, remainder) for band in range(1, k + 1)]
    return ordered.withColumn(
        "band", row_sum((col("place") > bound).cast("int") for bound in upper_bounds)
    )


def _nearest_centre(columns: Sequence[str], centres: Centres) -> Column:
    """Return a struct of the squared distance to the nearest centre and that centre's index."""

    def distance_to(index: int, centre: list[float]) -> Column:
        deltas = [
            col(column) - coordinate for column, coordinate in zip(columns, centre)
        ]
        return struct(
            row_sum(delta * delta for delta in deltas).alias("distance"),
            lit(index).alias("cluster"),
        )

    return array_min(
        array(*(distance_to(index, centre) for index, centre in enumerate(centres)))
    )


def _update_centres(
    points: DataFrame, columns: Sequence[str], old: Column, new: Column
) -> tuple[int, Centres]:
    """Return the number of reassigned points and the means of the new non-empty clusters."""
    sums = array(*map(F.sum, columns)).alias("sums")
    transitions = (
        points.groupBy(old.alias("old"), new.alias("new"))
        .agg(count("*").alias("size"), sums)
        .collect()
    )
    means = []
    for cluster in sorted({row.new for row in transitions}):
        assigned = [row for row in transitions if row.new == cluster]
        means.append(
            (
                np.sum([row.sums for row in assigned], axis=0)
                / sum(row.size for row in assigned)
            ).tolist()
        )
    return sum(row.size for row in transitions if row.old != row.new), means


def _reseed_empty_clusters(
    points: DataFrame, columns: Sequence[str], centres: Centres, k: int
) -> Centres:
    """Reseed empty clusters with the points farthest from their nearest centre."""
    while len(centres) < k:
        candidates = struct(
            _nearest_centre(columns, centres)["distance"], array(*columns)
        )
        distance, farthest = points.agg(F.max(candidates)).first()[0]
        if distance <= SQUARED_DISTANCE_TOLERANCE:
            break
        centres = [*centres, farthest]
    return centres
