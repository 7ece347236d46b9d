-- uses: team_game_sides
SELECT
    data_date, team_id, game_type, opp_id, opp_name,
    count(DISTINCT game_pk) AS num_games_team,
    count(*) FILTER (team_winner) AS wins_team,
    count(*) FILTER (opp_winner) AS losses_team,
    sum(team_score)::BIGINT AS runs_scored_team,
    sum(opp_score)::BIGINT AS runs_allowed_team
FROM team_game_sides
WHERE opp_name IS NOT NULL
GROUP BY ALL
