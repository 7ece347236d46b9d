-- uses: game_outcomes
SELECT
    fetched_at::DATE AS fetch_date,
    hour(fetched_at)::INT AS fetch_hour,
    count(*) FILTER (outcome = 'saved') AS n_saved,
    count(*) FILTER (outcome = 'invalid') AS n_invalid,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    avg((outcome = 'failed')::INT) AS failure_rate
FROM game_outcomes
GROUP BY ALL
