-- uses: flat_games
SELECT * EXCLUDE (fetch_id) FROM flat_games WHERE request_date BETWEEN DATE '2021-02-01' AND DATE '2023-12-31'
