-- uses: played_rows
SELECT pitching_game_score, avg(target_avg) AS target_avg, count(*) AS n_days FROM played_rows GROUP BY ALL
