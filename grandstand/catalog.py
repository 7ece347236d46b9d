"""Registry of named commands. Each command takes ``(spark, data_dir, ...)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from grandstand.jobs import (
    archive,
    crawl_run,
    flattening,
    inference,
    landing,
    loading,
    profile,
    snapshots,
    upserts,
)
from grandstand.models import (
    baseline,
    effects,
    forecast,
    importance,
    regression,
    segments,
    strength,
)
from grandstand.plans import (
    activity,
    box_scores,
    crawl_progress,
    estimates,
    feed,
    game_documents,
    performance,
    persistence,
    players,
    quality,
    rosters,
    schedules,
    seasons,
    team_results,
    teams,
    trends,
    wide_table,
)
from grandstand.streaming import crawl, player_state, summaries

Command = Callable[..., DataFrame]

SECTIONS: dict[str, tuple[Command, ...]] = {
    "Crawl processing": (
        crawl_run.crawl_to_clean_run,
        landing.schedule_crawl_store,
        landing.game_crawl_store,
        landing.crawl_landing_update,
        archive.archive_import,
        flattening.schedule_flatten_csv,
        flattening.game_flatten_csv,
        flattening.game_flatten_backfill,
        flattening.game_document_fields,
        flattening.schedule_flatten_update,
        flattening.schedule_flatten_resume,
    ),
    "Crawl reports": (
        crawl_progress.crawl_outcome_counts,
        crawl_progress.crawl_calendar,
        crawl_progress.schedule_crawl_gaps,
        landing.game_fetch_backlog,
        game_documents.lineup_slots,
        schedules.win_probability_swings,
        schedules.schedule_score_reconciliation,
    ),
    "Loading": (
        loading.csv_load,
        loading.dimension_csv_load,
        loading.dimension_files_import,
        loading.daily_feed_unnest,
        inference.feed_unnest_inferred,
        upserts.engagement_feed_upsert,
        upserts.games_feed_upsert,
    ),
    "Data quality": (
        profile.table_profile,
        estimates.approx_column_cardinality,
        quality.join_key_audit,
        quality.wide_join_coverage,
        loading.feed_quarantine,
        feed.feed_field_drift,
    ),
    "Feature tables": (
        seasons.date_dimension,
        box_scores.player_game_pitching,
        box_scores.player_day_stats,
        team_results.team_game_sides,
        team_results.team_day_results,
        team_results.standings_features,
        activity.days_since_last_game,
        rosters.roster_runs,
        wide_table.player_day_table,
        wide_table.engagement_wide_table,
    ),
    "Snapshots": (
        snapshots.engagement_report,
        snapshots.feed_to_wide_snapshot,
        snapshots.wide_snapshot_update,
        snapshots.wide_snapshot_refresh,
    ),
    "Engagement over time": (
        trends.daily_target_means,
        trends.monthly_target_means,
        trends.target_correlation_matrix,
        trends.season_part_engagement,
        activity.gameday_comparison,
        activity.engagement_decay,
        activity.engagement_immediate_drop,
        rosters.roster_move_engagement,
        persistence.player_autocorrelation,
        persistence.autocorrelation_histogram,
        persistence.autocorrelation_by_lag,
    ),
    "Players": (
        players.player_target_means,
        players.top_three_players_monthly,
        players.top_hundred_players_by_position,
        activity.long_inactive_top_players,
        players.position_engagement,
        players.position_distribution,
        estimates.approx_score_quantiles,
        players.player_mean_distribution,
        players.player_mean_density,
        players.demographic_engagement,
    ),
    "Teams": (
        teams.teams_per_year,
        estimates.approx_team_players,
        teams.team_season_win_ratio,
        teams.team_monthly_engagement,
        teams.top_teams_per_month,
        teams.team_top_ten_players,
        teams.team_top_ten_contribution,
        activity.long_inactive_by_team,
    ),
    "Performance": (
        performance.standings_rank_engagement,
        performance.game_type_engagement,
        performance.team_runs_engagement,
        performance.pitching_score_engagement,
        performance.runs_home_runs_engagement,
        performance.box_stat_engagement,
    ),
    "Models": (
        baseline.player_baseline,
        baseline.baseline_backtest,
        effects.player_day_effects,
        effects.day_effects,
        strength.team_strength_engagement,
        regression.performance_regression,
        regression.player_autoregression,
        forecast.engagement_forecast,
        forecast.forecast_errors,
        segments.player_segments,
        segments.segment_centres,
        importance.engagement_driver_ranking,
    ),
    "Streams": (
        crawl.stream_game_landing,
        crawl.stream_schedule_games,
        crawl.stream_fetch_health,
        summaries.stream_feed_daily_means,
        summaries.stream_team_results,
        summaries.stream_team_engagement,
        player_state.stream_player_idle_state,
        player_state.stream_current_roster,
    ),
}

COMMANDS: dict[str, Command] = {
    command.__name__: command for section in SECTIONS.values() for command in section
}
