-- uses: listed_rows
SELECT
    *,
    (dense_rank() OVER (PARTITION BY team_name ORDER BY round(target_avg, 9) DESC))::INT AS rank,
    sum(target_avg) OVER (PARTITION BY team_name ORDER BY round(target_avg, 9) DESC, player_name) AS running_total,
    sum(target_avg) OVER (PARTITION BY team_name) AS team_total
FROM (
    SELECT team_name, player_name, avg(target_avg) AS target_avg
    FROM listed_rows
    JOIN players USING (player_id)
    WHERE target_avg IS NOT NULL AND player_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 10
