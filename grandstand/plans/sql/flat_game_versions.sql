-- The flat row of every saved game response.
-- uses: game_outcomes
SELECT
    request_date,
    game_pk,
    fetched_at,
    fetch_id,
    coalesce(document ->> '$.scoreboard.gamePk', 'N/A') AS scoreboard_game_pk,
    coalesce(document ->> '$.boxscore.teams.away.team.id', 'N/A') AS team_id,
    coalesce(document ->> '$.boxscore.teams.away.team.name', 'N/A') AS team_name,
    coalesce(document ->> '$.game_status', 'N/A') AS game_status,
    coalesce(document ->> '$.error', 'N/A') AS error,
    list_transform(json_extract(document, '$.away_lineup[*]'),
        lambda id: CASE WHEN json_type(id) LIKE '%INT' THEN try_cast(id AS BIGINT) END) AS away_lineup,
    list_transform(json_extract(document, '$.home_lineup[*]'),
        lambda id: CASE WHEN json_type(id) LIKE '%INT' THEN try_cast(id AS BIGINT) END) AS home_lineup,
    list_transform(json_extract(document, '$.away_pitcher_lineup[*]'),
        lambda id: CASE WHEN json_type(id) LIKE '%INT' THEN try_cast(id AS BIGINT) END) AS away_pitcher_lineup,
    list_transform(json_extract(document, '$.home_pitcher_lineup[*]'),
        lambda id: CASE WHEN json_type(id) LIKE '%INT' THEN try_cast(id AS BIGINT) END) AS home_pitcher_lineup
FROM game_outcomes
WHERE outcome = 'saved'
