WITH days AS (
    SELECT * FROM rosters
    QUALIFY row_number() OVER (PARTITION BY player_id, data_date ORDER BY team_id NULLS LAST, status_code NULLS LAST) = 1
), islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY player_id ORDER BY data_date)
            - row_number() OVER (PARTITION BY player_id, team_id, status_code ORDER BY data_date) AS island
    FROM days
)
SELECT
    player_id,
    (row_number() OVER (PARTITION BY player_id ORDER BY min(data_date)))::INT AS run_number,
    team_id,
    status_code,
    min(data_date) AS first_date,
    max(data_date) AS last_date,
    count(*) AS n_days
FROM islands
GROUP BY player_id, team_id, status_code, island
