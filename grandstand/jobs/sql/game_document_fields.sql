-- uses: game_outcomes
WITH
    current_games AS (
        SELECT request_date, game_pk, document
        FROM game_outcomes
        WHERE outcome = 'saved' AND request_date BETWEEN DATE '2021-02-01' AND DATE '2023-12-31'
        QUALIFY row_number() OVER (PARTITION BY request_date, game_pk ORDER BY fetched_at DESC, fetch_id DESC) = 1
    ),
    lineups(field) AS (VALUES ('away_lineup'), ('home_lineup'), ('away_pitcher_lineup'), ('home_pitcher_lineup')),
    stamps(field, path) AS (
        VALUES
            ('gamePk', '$.scoreboard.gamePk'),
            ('team_id', '$.boxscore.teams.away.team.id'),
            ('team_name', '$.boxscore.teams.away.team.name')
    )
SELECT request_date, game_pk, entry.key AS field, coalesce(entry.value ->> '$', 'N/A') AS value
FROM current_games, json_each(document) AS entry
WHERE entry.key NOT IN ('scoreboard', 'boxscore', 'home_team_data', 'away_team_data')
    AND entry.key NOT IN (SELECT field FROM lineups UNION ALL SELECT field FROM stamps)
UNION ALL
SELECT request_date, game_pk, field, CASE WHEN json_type(document -> field) = 'ARRAY' THEN document ->> field ELSE '[]' END
FROM current_games, lineups
UNION ALL
SELECT request_date, game_pk, field, coalesce(document ->> path, 'N/A') FROM current_games, stamps
