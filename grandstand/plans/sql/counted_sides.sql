-- Both sides of every scored regular or postseason game.
WITH counted AS (
    SELECT * FROM games
    WHERE game_type IN ('R', 'F', 'D', 'L', 'W', 'C', 'P') AND home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT
    data_date, game_pk, game_type, 1 AS is_home_team,
    home_id AS team_id, home_name AS team_name, home_score AS team_score, home_winner AS team_winner,
    away_id AS opp_id, away_name AS opp_name, away_score AS opp_score, away_winner AS opp_winner
FROM counted
UNION ALL
SELECT
    data_date, game_pk, game_type, 0,
    away_id, away_name, away_score, away_winner,
    home_id, home_name, home_score, home_winner
FROM counted
