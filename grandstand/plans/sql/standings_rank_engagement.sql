-- uses: played_rows, standings_features
SELECT rank_kind, rank, avg(target_avg) AS target_avg
FROM (
    SELECT target_avg, division_rank_team AS division, league_rank_team AS league
    FROM played_rows
    JOIN standings_features USING (data_date, team_id)
) UNPIVOT (rank FOR rank_kind IN (division, league))
GROUP BY rank_kind, rank
