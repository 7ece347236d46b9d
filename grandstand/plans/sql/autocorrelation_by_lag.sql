-- uses: player_autocorrelation
SELECT lag, count(autocorrelation) AS n_players, avg(autocorrelation) AS mean_r, median(autocorrelation) AS median_r
FROM (SELECT range::INT AS lag FROM range(31))
LEFT JOIN player_autocorrelation USING (lag)
GROUP BY lag
