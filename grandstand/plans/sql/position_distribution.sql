-- uses: ranked_players
WITH means AS (
    SELECT primary_position_name, target_avg AS mean FROM ranked_players JOIN players USING (player_id)
), boxes AS (
    SELECT primary_position_name, count(*) AS n_players, min(mean) AS min_value, quantile_cont(mean, 0.25) AS q1,
        median(mean) AS median, quantile_cont(mean, 0.75) AS q3, max(mean) AS max_value
    FROM means
    GROUP BY primary_position_name
)
SELECT boxes.*, count(*) FILTER (q1 - mean > 1.5 * (q3 - q1) + 1e-9 OR mean - q3 > 1.5 * (q3 - q1) + 1e-9) AS n_outliers
FROM boxes
JOIN means USING (primary_position_name)
GROUP BY ALL
