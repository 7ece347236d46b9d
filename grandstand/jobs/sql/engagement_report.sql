-- uses: engagement_wide_table
SELECT dimension, value, count(*) AS n_rows, avg(target_avg) AS target_avg
FROM (
    SELECT target_avg, COLUMNS([
        'data_date', 'season_part', 'primary_position_name', 'roster_team_name', 'game_type', 'division_rank_team',
        'league_rank_team', 'runs_scored_team', 'pitching_game_score', 'rbi', 'strike_outs', 'runs_pitching'
    ])::VARCHAR
    FROM engagement_wide_table
) UNPIVOT (value FOR dimension IN (COLUMNS(* EXCLUDE (target_avg))))
GROUP BY dimension, value
