-- uses: scored_days
WITH series AS (
    SELECT player_id, target_avg, row_number() OVER (PARTITION BY player_id ORDER BY data_date) AS place FROM scored_days
), pairs AS (
    SELECT later.player_id, lag, CASE WHEN earlier.target_avg IS NOT NULL THEN later.target_avg END AS a,
        CASE WHEN later.target_avg IS NOT NULL THEN earlier.target_avg END AS b
    FROM (SELECT *, unnest(range(31))::INT AS lag FROM series) later
    LEFT JOIN series earlier ON earlier.player_id = later.player_id AND earlier.place = later.place - lag
)
SELECT
    player_id,
    lag,
    count(a) AS n_pairs,
    CASE WHEN max(a) - min(a) > 1e-12 AND max(b) - min(b) > 1e-12 THEN corr(a, b) END AS autocorrelation
FROM pairs
GROUP BY player_id, lag
