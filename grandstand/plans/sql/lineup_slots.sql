-- uses: flat_games
WITH lists AS (
    SELECT * FROM flat_games
    UNPIVOT (players FOR lineup IN (away_lineup, home_lineup, away_pitcher_lineup, home_pitcher_lineup))
)
SELECT request_date, game_pk, lineup, generate_subscripts(players, 1)::INT AS slot, unnest(players) AS player_id FROM lists
UNION ALL
SELECT request_date, game_pk, lineup, 0, NULL FROM lists WHERE len(players) = 0
