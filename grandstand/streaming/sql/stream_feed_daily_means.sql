-- uses: feed_targets
SELECT data_date, count(*) AS n_players, avg(COLUMNS('^target')) FROM feed_targets GROUP BY data_date
