-- uses: schedule_outcomes, game_outcomes
SELECT
    kind,
    request_date,
    source_id,
    fetch_id,
    CASE
        WHEN fetched_at < DATE '2021-07-01' THEN 'kept'
        WHEN min(fetched_at) OVER (PARTITION BY kind, request_date, source_id) < DATE '2021-07-01' THEN 'replaced'
        ELSE 'added'
    END AS action,
    len(list_distinct(json_keys(document)))::INTEGER AS n_fields
FROM (
    SELECT 'schedule' AS kind, request_date, league_id AS source_id, fetched_at, fetch_id, document
    FROM schedule_outcomes WHERE saved
    UNION ALL
    SELECT 'game', request_date, game_pk, fetched_at, fetch_id, document FROM game_outcomes WHERE outcome = 'saved'
)
QUALIFY row_number() OVER (PARTITION BY kind, request_date, source_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
