-- uses: scored_rows
SELECT (row_number() OVER (ORDER BY round(target_avg, 9) DESC, player_id))::INT AS rank, *
FROM (SELECT player_id, avg(target_avg) AS target_avg FROM scored_rows WHERE target_avg IS NOT NULL GROUP BY player_id)
