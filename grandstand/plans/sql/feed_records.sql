-- The records of readable cells in deliveries that have a day.
-- uses: feed_cells
SELECT
    *,
    CASE WHEN json_type(record, '$.playerId') LIKE '%INT' THEN try_cast(record ->> '$.playerId' AS BIGINT) END AS player_id,
    CASE WHEN json_type(record, '$.teamId') LIKE '%INT' THEN try_cast(record ->> '$.teamId' AS BIGINT) END AS team_id,
    CASE WHEN json_type(record, '$.gamePk') LIKE '%INT' THEN try_cast(record ->> '$.gamePk' AS BIGINT) END AS game_pk
FROM (
    SELECT delivery_id, received_at, data_date, replace(column_name, '_json', '') AS entity,
        unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM feed_cells
    WHERE data_date IS NOT NULL
)
