"""Forecast the four engagement targets for each player and day.

Engagement is roughly the product of the player's baseline, seasonality and that day's events, so the model is
log-linear. The mean in log space also approximates the median, which minimizes absolute error. To avoid target
leakage, each day's features use only targets from earlier days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    inline,
    isnotnull,
    lag,
    last,
    lit,
    log,
    log1p,
    struct,
    weekday,
    when,
)

from grandstand.functions.calendar import SEASON_PARTS
from grandstand.functions.numeric import clamp, or_zero, row_mean
from grandstand.models.baseline import TEST_START_DATE, overall_levels
from grandstand.models.ridge import fit_ridge_models
from grandstand.operators.copies import gather_by
from grandstand.operators.joins import (
    enrich,
    allow_copartitioned_joins,
    prevent_broadcast,
)
from grandstand.operators.sequences import with_rows_since
from grandstand.plans.box_scores import aggregate_daily_stats
from grandstand.plans.scores import (
    PLAYER_DAY_KEYS,
    PLAYER_FIRST_KEYS,
    deduplicate_days_by_player,
)
from grandstand.plans.seasons import with_calendar
from grandstand.sources.schemas import TARGETS
from grandstand.sources.tables import read_table, store
from grandstand.sources.task_sizes import tasks_sized_for
from grandstand.sources.workspace import (
    codegen_method_limit,
    new_temp_path,
    materialize,
)

PREDICTION_COLUMNS = ("pred1", "pred2", "pred3", "pred4")
MAX_TARGET = 100.0
# Added before taking logarithms, since a target can be 0.
LOG_OFFSET = 0.05
RIDGE_PENALTY = 0.001
RECENT_DAYS = 7
HISTORY_TABLES = ("engagement", "rosters", "player_box_scores")
GAME_STATS = (
    "runs_scored",
    "home_runs",
    "rbi",
    "hits",
    "strike_outs",
    "strike_outs_pitching",
    "runs_pitching",
)
LOG_TARGET_COLUMNS = tuple(f"log_{target}" for target in TARGETS)
CONTEXT_COLUMNS = ("played", "in_season")
DAILY_FACT_COLUMNS = ("stats", "idle_days", "active")


def _log_transform(target: str) -> Column:
    return log(col(target) + LOG_OFFSET)


def _load_player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player-day with the targets and the roster, game and calendar data known by end of day."""
    daily_rosters = (
        gather_by(read_table(spark, data_dir, "rosters").drop("status"), "player_id")
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(
            F.min("team_id").alias("team_id"),
            bool_or(col("status_code") == "A").alias("active"),
        )
    )
    daily_totals = aggregate_daily_stats(
        read_table(spark, data_dir, "player_box_scores"), GAME_STATS
    ).repartition("player_id")
    # Pack the stats into a struct so that a day without a game stores a single null.
    log_stats = struct(*(log1p(F.abs(stat)).alias(stat) for stat in GAME_STATS))
    daily_stats = daily_totals.select(*PLAYER_DAY_KEYS, log_stats.alias("stats"))
    days = deduplicate_days_by_player(read_table(spark, data_dir, "engagement"))
    for fact_table in (daily_rosters, daily_stats):
        days = enrich(days, prevent_broadcast(fact_table), PLAYER_FIRST_KEYS)
    days = with_calendar(days, read_table(spark, data_dir, "seasons")).withColumn(
        "played", isnotnull("stats")
    )
    return with_rows_since(days, "player_id", "data_date", "played", "idle_days")


def _with_history_features(days: DataFrame) -> DataFrame:
    """Add expanding-window, rolling-window and lag features computed from each player's earlier days."""
    player_window = Window.partitionBy("player_id").orderBy("data_date")
    expanding_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    rolling_window = player_window.rowsBetween(-RECENT_DAYS, -1)
    with_log_targets = days.withColumns(
        dict(zip(LOG_TARGET_COLUMNS, map(_log_transform, TARGETS)))
    ).withColumn("overall", row_mean(LOG_TARGET_COLUMNS))
    return with_log_targets.withColumns(
        {name: col(name).cast("double") for name in CONTEXT_COLUMNS}
    ).select(
        *PLAYER_DAY_KEYS,
        *TARGETS,
        *DAILY_FACT_COLUMNS,
        "season_part",
        count("overall").over(expanding_window).alias("evidence"),
        *(
            avg(name).over(expanding_window).alias(f"{name}_ever")
            for name in (*LOG_TARGET_COLUMNS, "overall", *CONTEXT_COLUMNS)
        ),
        *(
            avg(name).over(rolling_window).alias(f"{name}_lately")
            for name in ("overall", *CONTEXT_COLUMNS)
        ),
        *(
            last(name, ignorenulls=True).over(expanding_window).alias(f"{name}_last")
            for name in LOG_TARGET_COLUMNS
        ),
        *(
            lag(name).over(player_window).alias(f"{name}_before")
            for name in DAILY_FACT_COLUMNS
        ),
        (
            col("team_id") != last("team_id", ignorenulls=True).over(expanding_window)
        ).alias("moved"),
    )


def _day_features(stats: Column, idle_days: Column, active: Column) -> list[Column]:
    return [
        isnotnull(stats),
        1 / (idle_days + 1),
        active,
        *(stats[stat] for stat in GAME_STATS),
    ]


def _features() -> list[Column]:
    """Return the feature expressions to evaluate on the output of ``_with_history_features``."""
    history_count = col("evidence")
    engagement_features = [
        *(
            col(f"{name}_{suffix}")
            for suffix in ("ever", "last")
            for name in LOG_TARGET_COLUMNS
        ),
        coalesce("overall_lately", "overall_ever"),
        # A short history gives a less reliable estimate of the player's baseline.
        history_count == 0,
        1 / (history_count + 1),
        col("overall_ever") / (history_count + 1),
    ]
    # Control for the boost that game days and in-season days gave to past engagement.
    context_features = [
        col(f"{name}_{suffix}")
        for name in CONTEXT_COLUMNS
        for suffix in ("ever", "lately")
    ]
    season_indicators = [col("season_part") == name for name, _, _ in SEASON_PARTS]
    return [
        *engagement_features,
        *context_features,
        *_day_features(*map(col, DAILY_FACT_COLUMNS)),
        *_day_features(*(col(f"{name}_before") for name in DAILY_FACT_COLUMNS)),
        col("moved"),
        *season_indicators,
        weekday("data_date") >= 5,
    ]


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player-day with its targets and a feature struct, for reuse across multiple passes.

    Only join and window results are materialized. Recomputing the rest is cheaper than writing and reading it.
    """
    with tasks_sized_for(spark, data_dir, HISTORY_TABLES), allow_copartitioned_joins(
        spark
    ):
        days = materialize(
            _with_history_features(_load_player_history(spark, data_dir))
        )
    feature_columns = (
        or_zero(feature.cast("double")).alias(f"x{index}")
        for index, feature in enumerate(_features())
    )
    return days.select(
        *PLAYER_DAY_KEYS, *TARGETS, struct(*feature_columns).alias("features")
    )


def train(days: DataFrame) -> PipelineModel:
    """Fit one ridge regression per target. A target with no non-null training labels is forecast as about 1."""
    features = [f"features.{name}" for name in days.schema["features"].dataType.names]
    labels = [
        when(isnotnull(target), or_zero(_log_transform(target))) for target in TARGETS
    ]

    def build_stage(output_column: str, coefficients: list[float]) -> SQLTransformer:
        formula = " + ".join(
            f"{coef!r}D * {term}" for coef, term in zip(coefficients, ["1", *features])
        )
        return SQLTransformer(
            statement=f"SELECT *, {formula} AS {output_column} FROM __THIS__"
        )

    return PipelineModel(
        list(
            map(
                build_stage,
                PREDICTION_COLUMNS,
                fit_ridge_models(days, features, labels, RIDGE_PENALTY),
            )
        )
    )


def predict(model_path: str, days: DataFrame) -> DataFrame:
    """Add the predictions of a saved model to rows of the feature table."""
    log_predictions = PipelineModel.load(model_path).transform(days)
    clamped_predictions = {
        name: clamp(exp(name) - LOG_OFFSET, 0.0, MAX_TARGET)
        for name in PREDICTION_COLUMNS
    }
    return log_predictions.withColumns(clamped_predictions).drop("features")


def measure_errors(forecasts: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return the mean absolute error (MAE) per target for the model and for a training-median baseline."""
    target_structs = [
        struct(
            lit(target).alias("target"),
            col(target).alias("value"),
            col(name).alias("forecast"),
        )
        for target, name in zip(TARGETS, PREDICTION_COLUMNS)
    ]
    unpivoted = forecasts.select(inline(array(*target_structs))).filter(
        isnotnull("value")
    )
    return (
        enrich(
            unpivoted,
            broadcast(overall_levels(train_df).select("target", "median")),
            ["target"],
        )
        .groupBy("target")
        .agg(
            count("*").alias("n_values"),
            avg(F.abs(col("forecast") - col("value"))).alias("mae"),
            avg(F.abs(col("median") - col("value"))).alias("median_mae"),
        )
    )


def _backtest(
    spark: SparkSession, data_dir: str, folder: str, test_from: dt.date
) -> tuple[DataFrame, DataFrame]:
    days = build_feature_table(spark, data_dir)
    train_df = days.filter(col("data_date") < test_from)
    test_df = days.filter(col("data_date") >= test_from)
    train(train_df).write().overwrite().save(f"{folder}/forecast_model")
    with codegen_method_limit(spark):
        forecasts = store(
            predict(f"{folder}/forecast_model", test_df), f"{folder}/forecasts"
        )
    return forecasts, store(
        measure_errors(forecasts, train_df), f"{folder}/reports/forecast_errors"
    )


def engagement_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: dt.date = TEST_START_DATE,
) -> DataFrame:
    """Train on days before ``test_from``, save the model, and forecast every player-day from that date onward."""
    forecasts, _ = _backtest(
        spark, data_dir, output_dir or new_temp_path(spark, "forecast"), test_from
    )
    return forecasts.select(*PLAYER_DAY_KEYS, *PREDICTION_COLUMNS)


def forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: dt.date = TEST_START_DATE,
) -> DataFrame:
    """Return the test-set MAE per target for the model and for the training-median baseline."""
    _, errors = _backtest(
        spark, data_dir, output_dir or new_temp_path(spark, "forecast"), test_from
    )
    return errors
