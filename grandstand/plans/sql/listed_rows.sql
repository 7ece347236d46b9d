-- Every pair of an engagement row and a roster row of its player and day, with the team's name.
-- uses: scored_rows
SELECT data_date, player_id, target_avg, team_name
FROM scored_rows
JOIN rosters USING (data_date, player_id)
JOIN teams USING (team_id)
WHERE team_name IS NOT NULL
