-- uses: played_rows
SELECT stat, value, avg(target_avg) AS target_avg, count(target1) AS n_days
FROM played_rows UNPIVOT (value FOR stat IN (rbi, strike_outs, runs_pitching))
GROUP BY stat, value
