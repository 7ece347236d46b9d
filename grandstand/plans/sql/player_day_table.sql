-- uses: scored_days, player_day_stats, team_game_sides
SELECT
    e.data_date,
    e.player_id,
    e.target_avg,
    r.roster_team_id,
    s.game_team_id,
    coalesce(s.num_games, 0) AS num_games,
    count(t.game_pk) AS num_games_team,
    count(*) FILTER (t.team_winner) AS wins_team,
    coalesce(sum(t.team_score), 0)::BIGINT AS runs_scored_team,
    coalesce(sum(t.opp_score), 0)::BIGINT AS runs_allowed_team
FROM scored_days e
LEFT JOIN (SELECT data_date, player_id, min(team_id) AS roster_team_id FROM rosters GROUP BY ALL) r
    USING (data_date, player_id)
LEFT JOIN player_day_stats s USING (data_date, player_id)
LEFT JOIN (SELECT DISTINCT * FROM team_game_sides) t ON t.data_date = e.data_date AND t.team_id = s.game_team_id
GROUP BY ALL
