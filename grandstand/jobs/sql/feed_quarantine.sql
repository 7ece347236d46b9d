-- uses: deliveries, feed_cells
SELECT delivery_id, 'feed_date' AS column_name, 'bad_date' AS reason, 1::BIGINT AS n_bad
FROM deliveries
WHERE data_date IS NULL
UNION ALL
SELECT delivery_id, column_name, 'unreadable', 1 FROM feed_cells WHERE records IS NULL
UNION ALL
SELECT delivery_id, column_name, 'missing_key', count(*)
FROM (
    SELECT
        delivery_id,
        column_name,
        unnest(records) AS record,
        CASE
            WHEN column_name IN ('games_json', 'events_json') THEN '$.gamePk'
            WHEN column_name IN ('team_box_scores_json', 'standings_json') THEN '$.teamId'
            ELSE '$.playerId'
        END AS key_path
    FROM feed_cells
)
WHERE (json_type(record, key_path) LIKE '%INT') IS NOT TRUE
GROUP BY delivery_id, column_name
