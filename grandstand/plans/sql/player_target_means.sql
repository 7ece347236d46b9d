-- uses: scored_rows
SELECT player_id, avg(COLUMNS('^target')) FROM scored_rows GROUP BY player_id
