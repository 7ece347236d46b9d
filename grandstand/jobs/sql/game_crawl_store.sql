-- uses: game_outcomes
SELECT
    request_date,
    game_pk,
    count(*) OVER request AS n_attempts,
    fetch_id,
    outcome,
    CASE WHEN outcome = 'saved' THEN strftime(request_date, 'games/%Y/%m/%d/') || game_pk || '.json' END AS object_key
FROM game_outcomes
WINDOW request AS (PARTITION BY request_date, game_pk)
QUALIFY row_number() OVER (request ORDER BY outcome = 'saved' DESC, fetched_at DESC, fetch_id DESC) = 1
