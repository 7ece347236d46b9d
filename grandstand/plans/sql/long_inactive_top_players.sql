-- uses: idle_counts
SELECT (row_number() OVER (ORDER BY round(target_avg, 9) DESC, player_name))::INT AS rank, *
FROM (
    SELECT player_name, avg(target_avg) AS target_avg
    FROM idle_counts
    JOIN players USING (player_id)
    WHERE days_since_last_game >= 1000 AND target_avg IS NOT NULL AND player_name IS NOT NULL
    GROUP BY player_name
)
QUALIFY rank <= 10
