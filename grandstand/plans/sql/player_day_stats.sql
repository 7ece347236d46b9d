-- uses: measured_lines
SELECT
    data_date,
    player_id,
    count(DISTINCT game_pk) AS num_games,
    count(DISTINCT team_id) AS num_teams,
    min(team_id) AS game_team_id,
    coalesce(sum(runs_scored), 0)::BIGINT AS runs_scored,
    coalesce(sum(home_runs), 0)::BIGINT AS home_runs,
    coalesce(sum(strike_outs), 0)::BIGINT AS strike_outs,
    coalesce(sum(base_on_balls), 0)::BIGINT AS base_on_balls,
    coalesce(sum(hits), 0)::BIGINT AS hits,
    coalesce(sum(hit_by_pitch), 0)::BIGINT AS hit_by_pitch,
    coalesce(sum(at_bats), 0)::BIGINT AS at_bats,
    coalesce(sum(caught_stealing), 0)::BIGINT AS caught_stealing,
    coalesce(sum(stolen_bases), 0)::BIGINT AS stolen_bases,
    coalesce(sum(ground_into_double_play), 0)::BIGINT AS ground_into_double_play,
    coalesce(sum(ground_into_triple_play), 0)::BIGINT AS ground_into_triple_play,
    coalesce(sum(plate_appearances), 0)::BIGINT AS plate_appearances,
    coalesce(sum(total_bases), 0)::BIGINT AS total_bases,
    coalesce(sum(rbi), 0)::BIGINT AS rbi,
    coalesce(sum(left_on_base), 0)::BIGINT AS left_on_base,
    coalesce(sum(sac_bunts), 0)::BIGINT AS sac_bunts,
    coalesce(sum(sac_flies), 0)::BIGINT AS sac_flies,
    coalesce(sum(games_started_pitching), 0)::BIGINT AS games_started_pitching,
    coalesce(sum(runs_pitching), 0)::BIGINT AS runs_pitching,
    coalesce(sum(home_runs_pitching), 0)::BIGINT AS home_runs_pitching,
    coalesce(sum(strike_outs_pitching), 0)::BIGINT AS strike_outs_pitching,
    coalesce(sum(base_on_balls_pitching), 0)::BIGINT AS base_on_balls_pitching,
    coalesce(sum(hits_pitching), 0)::BIGINT AS hits_pitching,
    coalesce(sum(earned_runs), 0)::BIGINT AS earned_runs,
    coalesce(sum(batters_faced), 0)::BIGINT AS batters_faced,
    coalesce(sum(saves), 0)::BIGINT AS saves,
    coalesce(sum(blown_saves), 0)::BIGINT AS blown_saves,
    coalesce(sum(innings_pitched_as_frac), 0) AS innings_pitched_as_frac,
    coalesce(sum(pitching_game_score), 0)::BIGINT AS pitching_game_score,
    coalesce(sum(no_hitter), 0)::BIGINT AS no_hitter
FROM measured_lines
GROUP BY data_date, player_id
