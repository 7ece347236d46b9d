-- uses: current_at_bats
SELECT
    league_id,
    request_date,
    game_pk,
    count(*) AS n_at_bats,
    sum(abs(swing)) AS total_swing,
    first(at_bat_index ORDER BY abs(swing) DESC, at_bat_index, swing DESC) AS top_at_bat,
    first(swing ORDER BY abs(swing) DESC, at_bat_index, swing DESC) AS top_swing
FROM (SELECT *, home_team_win_probability_added AS swing FROM current_at_bats)
WHERE game_pk IS NOT NULL AND at_bat_index IS NOT NULL AND swing IS NOT NULL
GROUP BY ALL
