-- uses: player_autocorrelation
SELECT grid.lag, bin, count(autocorrelation) AS n_players
FROM (SELECT range::INT AS lag, unnest(range(20))::INT AS bin FROM range(1, 31)) grid
LEFT JOIN player_autocorrelation p
    ON p.lag = grid.lag
    AND round(autocorrelation, 9) >= (bin - 10) / 10
    AND (round(autocorrelation, 9) < (bin - 9) / 10 OR bin = 19)
GROUP BY grid.lag, bin
