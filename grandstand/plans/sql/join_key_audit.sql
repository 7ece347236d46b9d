SELECT table_name, data_date, key_text, count(*) AS n_rows, count(DISTINCT version) AS n_versions
FROM (
    SELECT 'engagement' AS table_name, data_date, player_id::VARCHAR AS key_text, to_json(t) AS version FROM engagement t
    UNION ALL SELECT 'rosters', data_date, player_id::VARCHAR, to_json(t) FROM rosters t
    UNION ALL SELECT 'standings', data_date, team_id::VARCHAR, to_json(t) FROM standings t
    UNION ALL SELECT 'games', data_date, game_pk::VARCHAR, to_json(t) FROM games t
    UNION ALL SELECT 'team_box_scores', data_date, game_pk || '/' || team_id, to_json(t) FROM team_box_scores t
    UNION ALL SELECT 'player_box_scores', data_date, game_pk || '/' || player_id, to_json(t) FROM player_box_scores t
)
GROUP BY ALL
HAVING count(*) > 1
