-- uses: target_values
SELECT target, count(mean) AS n_players, avg(mean) AS mean_value, min(mean) AS min_value,
    quantile_cont(mean, 0.25) AS q1, median(mean) AS median, quantile_cont(mean, 0.75) AS q3, max(mean) AS max_value
FROM (SELECT unnest(['target1', 'target2', 'target3', 'target4']) AS target)
LEFT JOIN (SELECT target, avg(value) AS mean FROM target_values GROUP BY target, player_id) USING (target)
GROUP BY target
