SELECT player_id, min(data_date) OVER (PARTITION BY player_id) AS first_date, data_date, team_id, status_code, status
FROM rosters
QUALIFY 1 = row_number() OVER (
    PARTITION BY player_id ORDER BY data_date DESC, team_id NULLS LAST, status_code NULLS LAST, status NULLS LAST
)
