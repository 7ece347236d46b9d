-- uses: target_values
WITH training AS (SELECT * FROM target_values WHERE data_date < DATE '2021-08-01')
SELECT
    target,
    own IS NULL AS is_new,
    count(*) AS n_values,
    avg(abs(coalesce(own, overall) - value)) AS mae,
    avg(coalesce(own, overall) - value) AS bias
FROM target_values
LEFT JOIN (SELECT target, player_id, 0.85 * (avg(value) + median(value)) / 2 AS own FROM training GROUP BY ALL)
    USING (target, player_id)
LEFT JOIN (SELECT target, 0.85 * (avg(value) + median(value)) / 2 AS overall FROM training GROUP BY ALL) USING (target)
WHERE data_date >= DATE '2021-08-01'
GROUP BY ALL
