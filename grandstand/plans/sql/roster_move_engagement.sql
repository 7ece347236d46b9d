-- uses: scored_rows
WITH moves AS (
    SELECT player_id, data_date AS move_date
    FROM (SELECT player_id, data_date, min(team_id) AS team FROM rosters WHERE team_id IS NOT NULL GROUP BY ALL)
    QUALIFY team <> lag(team) OVER (PARTITION BY player_id ORDER BY data_date)
)
SELECT (data_date - move_date)::INT AS day_offset, count(*) AS n_rows, avg(target_avg) AS target_avg
FROM moves
JOIN scored_rows USING (player_id)
WHERE abs(data_date - move_date) <= 7
GROUP BY 1
