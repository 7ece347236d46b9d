-- uses: player_day_stats
SELECT
    date_trunc('month', data_date)::DATE AS month_start,
    count(*) AS n_days,
    count(*) FILTER (NOT has_season) AS n_no_season,
    count(*) FILTER (NOT has_player) AS n_no_player,
    count(*) FILTER (NOT has_roster) AS n_no_roster,
    count(*) FILTER (has_roster AND NOT has_team_name) AS n_no_team_name,
    count(*) FILTER (num_games IS NULL) AS n_no_box_score,
    count(*) FILTER (game_team_id IS NOT NULL AND NOT has_standing) AS n_no_standing
FROM (
    SELECT
        *,
        year(e.data_date) IN (SELECT season_year FROM seasons) AS has_season,
        e.player_id IN (SELECT player_id FROM players) AS has_player,
        EXISTS (SELECT 1 FROM rosters r WHERE r.data_date = e.data_date AND r.player_id = e.player_id) AS has_roster,
        EXISTS (
            SELECT 1 FROM rosters r JOIN teams USING (team_id)
            WHERE r.data_date = e.data_date AND r.player_id = e.player_id AND team_name IS NOT NULL
        ) AS has_team_name,
        EXISTS (SELECT 1 FROM standings s WHERE s.data_date = e.data_date AND s.team_id = game_team_id) AS has_standing
    FROM (SELECT DISTINCT data_date, player_id FROM engagement) e
    LEFT JOIN player_day_stats USING (data_date, player_id)
)
GROUP BY 1
