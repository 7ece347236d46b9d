"""Validate fitted models against NumPy and pandas reference implementations or by holdout accuracy."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from grandstand.models import effects, forecast, regression, strength
from grandstand.sources.schemas import TARGETS
from grandstand.statements import build_statement
from tests.messy_league import generate_messy_tables
from tests.rows import engagement_row, player_box_score_row
from tests.support import (
    assert_rows_equal,
    parse_date,
    query_pandas,
    query_rows,
    write_tables,
)


@pytest.fixture(params=["sample", "messy"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_effects_match_ten_iterations_of_alternating_means(spark, data_dir):
    scores_pdf = (
        query_pandas(data_dir, build_statement("scored_rows"))
        .dropna(subset="target_avg")
        .assign(effect=0.0)
    )
    for _ in range(10):
        scores_pdf["level"] = (
            (scores_pdf.target_avg - scores_pdf.effect)
            .groupby(scores_pdf.player_id)
            .transform("mean")
        )
        scores_pdf["effect"] = (
            (scores_pdf.target_avg - scores_pdf.level)
            .groupby(scores_pdf.data_date)
            .transform("mean")
        )

    def build_expected_rows(group_key: pd.Series, fitted_col: str) -> list[tuple]:
        return [
            (key, len(group), group.target_avg.mean(), group[fitted_col].iloc[0])
            for key, group in scores_pdf.groupby(group_key)
        ]

    assert_rows_equal(
        effects.player_day_effects(spark, data_dir),
        build_expected_rows(scores_pdf.player_id, "level"),
    )
    assert_rows_equal(
        effects.day_effects(spark, data_dir),
        build_expected_rows(scores_pdf.data_date.dt.date, "effect"),
    )


def test_team_ratings_match_fifteen_synchronous_updates(spark, data_dir):
    games_sql = """
        SELECT year(data_date), home_id, away_id, home_score - away_score AS margin FROM (SELECT DISTINCT * FROM games)
        WHERE game_type IN ('R', 'F', 'D', 'L', 'W', 'C', 'P') AND margin IS NOT NULL
    """
    games_by_team_season = defaultdict(list)
    for year, home, away, margin in query_rows(data_dir, games_sql):
        games_by_team_season[home, year].append((margin, (away, year)))
        games_by_team_season[away, year].append((-margin, (home, year)))
    ratings = dict.fromkeys(games_by_team_season, 0.0)
    for _ in range(15):
        adjusted_margins = {
            key: np.mean([margin + ratings[opponent] for margin, opponent in games])
            for key, games in games_by_team_season.items()
        }
        ratings = {
            key: (ratings[key] + adjusted_margins[key]) / 2
            for key in games_by_team_season
        }
    mean_engagement_sql = f"""
        SELECT team_id, year(data_date), avg(target_avg) FROM ({build_statement("scored_days")})
        JOIN (SELECT DISTINCT data_date, player_id, team_id FROM rosters) USING (data_date, player_id) GROUP BY ALL
    """
    mean_engagement = {
        (team, year): mean
        for team, year, mean in query_rows(data_dir, mean_engagement_sql)
    }
    expected = [
        (*key, len(games), ratings[key], mean_engagement.get(key))
        for key, games in games_by_team_season.items()
    ]
    assert_rows_equal(strength.team_strength_engagement(spark, data_dir), expected)


def test_performance_coefficients_match_least_squares_fit(spark, data_dir):
    join_sql = f"({build_statement('scored_rows')}) JOIN ({build_statement('player_day_stats')}) USING (data_date, player_id)"
    training_pdf = query_pandas(
        data_dir,
        f"SELECT *, 1 AS intercept FROM {join_sql} WHERE target_avg IS NOT NULL",
    )
    terms = ["intercept", *regression.PERFORMANCE_TERMS]
    coefficients = np.linalg.lstsq(
        training_pdf[terms].to_numpy(float), training_pdf.target_avg
    )[0]
    expected = [
        (term, coefficient, len(training_pdf))
        for term, coefficient in zip(terms, coefficients)
    ]
    assert_rows_equal(regression.performance_regression(spark, data_dir), expected)


def test_collinear_features_yield_null_coefficients(spark, tmp_path):
    rng = np.random.default_rng(2)
    box_scores = [
        dict(zip(regression.PERFORMANCE_TERMS, rng.integers(0, 5, 6).tolist()))
        for _ in range(40)
    ]
    box_scores = [stats | {"rbi": stats["home_runs"]} for stats in box_scores]
    data_dir = write_tables(
        tmp_path,
        engagement=[
            engagement_row("2021-05-01", player, rng.uniform(0, 9))
            for player in range(40)
        ],
        player_box_scores=[
            player_box_score_row("2021-05-01", player, **stats)
            for player, stats in enumerate(box_scores)
        ],
    )
    assert_rows_equal(
        regression.performance_regression(spark, data_dir).drop("term"),
        [(None, 40)] * 7,
    )


def fit_reference_autoregressions(data_dir: str) -> list[tuple]:
    """Fit a reference autoregression with NumPy for each player with at least 30 complete observations."""
    fits = []
    for player, player_pdf in query_pandas(
        data_dir, build_statement("scored_days")
    ).groupby("player_id"):
        series = player_pdf.set_index("data_date").target_avg.sort_index().asfreq("D")
        training_pdf = pd.DataFrame(
            {
                "one": 1.0,
                "day": series.shift(1),
                "week": series.shift(7),
                "score": series,
            }
        ).dropna()
        if len(training_pdf) >= 30:
            features = training_pdf.drop(columns="score").to_numpy()
            coefficients, _, rank, _ = np.linalg.lstsq(features, training_pdf.score)
            rmse = np.sqrt(np.mean((features @ coefficients - training_pdf.score) ** 2))
            fits.append(
                (
                    player,
                    len(training_pdf),
                    *([*coefficients, rmse] if rank == 3 else [None] * 4),
                )
            )
    return fits


def test_autoregressions_match_least_squares_fits(spark, sample):
    assert_rows_equal(
        regression.player_autoregression(spark, sample),
        fit_reference_autoregressions(sample),
    )


def test_constant_and_linear_series_yield_null_autoregression_coefficients(
    spark, tmp_path
):
    noise = np.random.default_rng(3).uniform(0, 9, 60).tolist()
    series = [
        [3.3] * 60,
        [0.1 * step for step in range(60)],
        [*noise[:20], None, *noise[21:]],
        noise[:37],
        noise[:36],
    ]
    rows = [
        engagement_row(
            str(parse_date("2021-05-01") + dt.timedelta(offset)), player, value
        )
        for player, values in enumerate(series)
        for offset, value in enumerate(values)
        if offset != 40
    ]
    data_dir = write_tables(tmp_path, engagement=rows + rows[::3])
    expected = fit_reference_autoregressions(data_dir)
    assert [(fit[0], fit[2] is None) for fit in expected] == [
        (0, True),
        (1, True),
        (2, False),
        (3, False),
    ]
    assert_rows_equal(regression.player_autoregression(spark, data_dir), expected)


def test_saved_forecast_beats_median_baseline_on_holdout(spark, sample, out):
    forecasts_pdf = (
        forecast.engagement_forecast(spark, sample, out)
        .toPandas()
        .astype({"data_date": "datetime64[us]"})
    )
    scores_pdf = query_pandas(sample, build_statement("scored_rows"))
    medians = scores_pdf[scores_pdf.data_date < "2021-08-01"][list(TARGETS)].median()
    holdout_pdf = (
        scores_pdf[scores_pdf.data_date >= "2021-08-01"]
        .drop_duplicates()
        .merge(forecasts_pdf, how="left", validate="1:1")
    )
    actual = holdout_pdf[list(TARGETS)]
    predicted = holdout_pdf[list(forecast.PREDICTION_COLUMNS)].to_numpy()
    assert len(holdout_pdf) == len(forecasts_pdf) > 5000
    assert ((predicted >= 0) & (predicted <= 100)).all()
    errors = (actual - predicted).abs()
    baseline_errors = (actual - medians).abs()
    assert np.nanmean(errors) <= 0.85 * np.nanmean(baseline_errors)

    assert Path(out, "forecast_model").is_dir()
    expected_report = [
        (
            target,
            int(errors[target].count()),
            errors[target].mean(),
            baseline_errors[target].mean(),
        )
        for target in TARGETS
    ]
    assert_rows_equal(
        spark.read.parquet(f"{out}/reports/forecast_errors"), expected_report
    )


def test_forecast_has_no_same_day_or_future_target_leakage(spark, messy, tmp_path):
    cutoff_date = parse_date("2021-10-01")
    tables = generate_messy_tables()
    tables["engagement"] = [
        (
            row | dict(zip(TARGETS, (99.0, None, 0.0, 50.0)))
            if row["data_date"] >= cutoff_date
            else row
        )
        for row in tables["engagement"]
    ]
    before_df, after_df = (
        forecast.engagement_forecast(spark, path)
        for path in (messy, write_tables(tmp_path, **tables))
    )
    assert_rows_equal(
        after_df.where(after_df.data_date <= cutoff_date),
        before_df.where(before_df.data_date <= cutoff_date),
    )
    assert before_df.dropna().count() == before_df.count()
    assert not after_df.exceptAll(before_df).isEmpty()


def test_empty_input_yields_null_coefficients(spark, empty):
    assert_rows_equal(
        regression.performance_regression(spark, empty).drop("term"), [(None, 0)] * 7
    )
