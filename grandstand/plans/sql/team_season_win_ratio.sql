-- uses: listed_rows, player_day_stats, team_day_results
SELECT
    team_name,
    year(data_date)::INT AS year,
    team_name || '_' || year(data_date) AS team_year,
    avg(target_avg) AS target_avg,
    coalesce(sum(won), 0)::BIGINT AS wins,
    coalesce(sum(played), 0)::BIGINT AS games,
    sum(won) / sum(played) AS pct_wins
FROM listed_rows
LEFT JOIN player_day_stats USING (data_date, player_id)
LEFT JOIN (
    SELECT data_date, team_id AS game_team_id, sum(wins_team) AS won, sum(num_games_team) AS played
    FROM team_day_results
    GROUP BY ALL
) USING (data_date, game_team_id)
GROUP BY ALL
