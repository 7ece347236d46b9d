-- uses: played_rows
SELECT runs_scored, home_runs, avg(target_avg) AS target_avg, count(target1) AS n_days FROM played_rows GROUP BY ALL
