WITH cells AS (
    SELECT 'seasons' AS table_name, to_json(t) AS line FROM seasons t
    UNION ALL
    SELECT 'teams' AS table_name, to_json(t) AS line FROM teams t
    UNION ALL
    SELECT 'players' AS table_name, to_json(t) AS line FROM players t
    UNION ALL
    SELECT 'engagement' AS table_name, to_json(t) AS line FROM engagement t
    UNION ALL
    SELECT 'games' AS table_name, to_json(t) AS line FROM games t
    UNION ALL
    SELECT 'rosters' AS table_name, to_json(t) AS line FROM rosters t
    UNION ALL
    SELECT 'player_box_scores' AS table_name, to_json(t) AS line FROM player_box_scores t
    UNION ALL
    SELECT 'team_box_scores' AS table_name, to_json(t) AS line FROM team_box_scores t
    UNION ALL
    SELECT 'standings' AS table_name, to_json(t) AS line FROM standings t
), filled AS (
    SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (value::VARCHAR NOT IN ('null', 'NaN')) AS n_filled
    FROM (SELECT table_name, unnest(json_keys(line)) AS column_name, unnest(json_extract(line, '$.*')) AS value FROM cells)
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, ordinal_position::INT AS position, coalesce(n_rows, 0) AS n_rows,
    coalesce(n_filled, 0) AS n_filled
FROM information_schema.columns
LEFT JOIN filled USING (table_name, column_name)
WHERE table_name IN (
    'seasons', 'teams', 'players', 'engagement', 'games', 'rosters', 'player_box_scores', 'team_box_scores', 'standings'
)
