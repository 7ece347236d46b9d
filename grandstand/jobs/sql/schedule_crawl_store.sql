-- uses: current_entries
SELECT row_number() OVER (ORDER BY request_date, game_pk) AS serial_number, request_date, game_pk
FROM current_entries
WHERE game_pk IS NOT NULL
