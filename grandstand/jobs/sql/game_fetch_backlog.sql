-- uses: current_entries, game_outcomes
SELECT
    request_date,
    game_pk,
    count(fetch_id) AS n_attempts,
    CASE WHEN count(fetch_id) = 0 THEN 'never_requested' ELSE 'failed' END AS reason,
    first(status_code ORDER BY fetched_at DESC, fetch_id DESC) AS last_status_code
FROM (SELECT DISTINCT request_date, game_pk FROM current_entries WHERE game_pk IS NOT NULL)
LEFT JOIN game_outcomes USING (request_date, game_pk)
GROUP BY request_date, game_pk
HAVING count(*) FILTER (outcome IN ('saved', 'invalid')) = 0
