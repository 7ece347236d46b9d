-- uses: flat_game_versions
SELECT
    request_date,
    game_pk,
    CASE WHEN year(request_date) < 2022 THEN 1 ELSE 2 END AS run_number,
    * EXCLUDE (request_date, game_pk, fetched_at)
FROM flat_game_versions
WHERE request_date BETWEEN DATE '2021-02-01' AND DATE '2023-12-31' AND (run_number = 2 OR year(fetched_at) < 2023)
QUALIFY row_number() OVER (PARTITION BY request_date, game_pk ORDER BY fetched_at DESC, fetch_id DESC) = 1
