-- uses: team_game_sides
SELECT
    team_id,
    year(data_date)::INT AS year,
    count(*) AS n_games,
    count(*) FILTER (team_winner) AS wins,
    count(*) FILTER (opp_winner) AS losses,
    sum(team_score)::BIGINT AS runs_scored,
    sum(opp_score)::BIGINT AS runs_allowed,
    coalesce(sum(hits_team), 0)::BIGINT AS hits
FROM (SELECT DISTINCT * FROM team_game_sides)
GROUP BY ALL
