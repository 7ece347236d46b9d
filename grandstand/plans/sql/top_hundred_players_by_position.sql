-- uses: ranked_players
WITH leaders AS (
    SELECT rank, player_id, player_name, primary_position_name, target_avg
    FROM ranked_players
    JOIN players USING (player_id)
    WHERE rank <= 100
)
SELECT
    *,
    (SELECT sum(target_avg) FROM leaders peers WHERE peers.primary_position_name = leaders.primary_position_name)
        / (SELECT nullif(sum(target_avg), 0) FROM leaders WHERE primary_position_name IS NOT NULL) AS position_share
FROM leaders
