"""Least-squares regression from aggregated moments. Coefficients are null when the solution is not unique."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    lit,
    map_from_arrays,
    sqrt,
    unix_date,
    when,
)

from grandstand.functions.numeric import has_variance
from grandstand.plans.performance import player_day_totals_with_stats
from grandstand.plans.scores import compute_player_day_scores, sum_score_totals
from grandstand.sources.tables import read_table

PERFORMANCE_TERMS = (
    "runs_scored",
    "home_runs",
    "rbi",
    "strike_outs",
    "strike_outs_pitching",
    "runs_pitching",
)
MIN_CASES = 30
# Two predictors whose squared correlation is this close to 1 are collinear up to rounding error.
COLLINEARITY_TOLERANCE = 1e-12


def solve_exactly(equations: Sequence[Sequence]) -> list[float] | None:
    """Solve a linear system given as an augmented matrix, or return None if it has no unique solution.

    Rational arithmetic detects a singular system without a numerical tolerance.
    """
    rows = [[Fraction(value or 0) for value in equation] for equation in equations]
    for column in range(len(rows)):
        pivot_index = next(
            (index for index in range(column, len(rows)) if rows[index][column]), None
        )
        if pivot_index is None:
            return None
        pivot_row = [value / rows[pivot_index][column] for value in rows[pivot_index]]
        rows[pivot_index] = rows[column]
        rows = [
            [
                value - row[column] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[column] = pivot_row
    return [float(row[-1]) for row in rows]


def performance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal effect of a run, home run, RBI or strikeout on the daily score, holding the others fixed.

    Spark aggregates the normal equations, and the sums are exact because the stats are integers. Only those
    seven equations are collected to the driver.
    """
    terms = ["intercept", *PERFORMANCE_TERMS]
    player_days_df = player_day_totals_with_stats(spark, data_dir, PERFORMANCE_TERMS)
    stat_lines_df = player_days_df.groupBy(
        lit(1).alias("intercept"), *PERFORMANCE_TERMS
    ).agg(*sum_score_totals())
    weight = col("n_scores").cast("decimal(20, 0)")
    lhs_exprs = [
        array(*(F.sum(weight * col(row) * col(column)) for column in terms))
        for row in terms
    ]
    rhs_exprs = [F.sum(col("score_sum") * col(row)) for row in terms]
    n_cases, lhs, rhs = stat_lines_df.agg(
        F.sum("n_scores"), array(*lhs_exprs), array(*rhs_exprs)
    ).first()
    coefficients = solve_exactly(
        [[*row, rhs_value] for row, rhs_value in zip(lhs, rhs)]
    ) or [None] * len(terms)
    coefficient_map = map_from_arrays(
        lit(terms), lit(coefficients).cast("array<double>")
    )
    return spark.range(1, numPartitions=1).select(
        explode(coefficient_map).alias("term", "coefficient"),
        lit(n_cases or 0).cast("bigint").alias("n_cases"),
    )


def player_autoregression(
    spark: SparkSession, data_dir: str, min_cases: int = MIN_CASES
) -> DataFrame:
    """Regress each player's score on their scores lagged by one and seven calendar days.

    With two predictors there is a closed-form solution, so a single aggregation fits all players.
    """
    player_window = Window.partitionBy("player_id").orderBy(unix_date("data_date"))
    lag_cols = {
        name: F.max("target_avg").over(player_window.rangeBetween(-lag, -lag))
        for name, lag in (("a", 1), ("b", 7))
    }
    lagged_df = compute_player_day_scores(
        read_table(spark, data_dir, "engagement")
    ).withColumns({**lag_cols, "y": col("target_avg")})
    moments = ("aa", "bb", "yy", "ab", "ay", "by")
    moments_df = (
        lagged_df.dropna(subset=["a", "b", "y"])
        .groupBy("player_id")
        .agg(
            count("*").alias("n_cases"),
            (has_variance("a") & has_variance("b")).alias("both_vary"),
            *(avg(name).alias(name) for name in ("a", "b", "y")),
            *(covar_pop(pair[0], pair[1]).alias(pair) for pair in moments),
        )
        .filter(col("n_cases") >= min_cases)
    )
    aa, bb, yy, ab, ay, by = map(col, moments)
    determinant = aa * bb - ab * ab
    divisor = when(
        col("both_vary") & (determinant > COLLINEARITY_TOLERANCE * aa * bb), determinant
    )
    lag1 = (ay * bb - by * ab) / divisor
    lag7 = (by * aa - ay * ab) / divisor
    return moments_df.select(
        "player_id",
        "n_cases",
        (col("y") - lag1 * col("a") - lag7 * col("b")).alias("intercept"),
        lag1.alias("lag1"),
        lag7.alias("lag7"),
        sqrt(F.abs(yy - lag1 * ay - lag7 * by)).alias("rmse"),
    )
