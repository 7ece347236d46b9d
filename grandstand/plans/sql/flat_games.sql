-- uses: flat_game_versions
SELECT * EXCLUDE (fetched_at) FROM flat_game_versions
QUALIFY row_number() OVER (PARTITION BY request_date, game_pk ORDER BY fetched_at DESC, fetch_id DESC) = 1
