-- uses: daily_target_means
WITH means AS (
    SELECT * FROM daily_target_means UNPIVOT (mean FOR name IN (target1, target2, target3, target4, target_avg))
), pairs AS (
    SELECT x, unnest(names) AS y
    FROM (SELECT unnest(names) AS x, names FROM (SELECT ['target1', 'target2', 'target3', 'target4', 'target_avg'] AS names))
), days AS (
    SELECT a.name AS x, b.name AS y, a.mean AS a, b.mean AS b FROM means a JOIN means b USING (data_date)
)
SELECT x, y, count(a) AS n_days, CASE WHEN max(a) - min(a) > 1e-12 AND max(b) - min(b) > 1e-12 THEN corr(a, b) END AS r
FROM pairs
LEFT JOIN days USING (x, y)
GROUP BY x, y
