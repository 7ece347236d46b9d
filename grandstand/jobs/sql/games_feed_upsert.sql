-- uses: feed_records
WITH versions AS (
    SELECT
        game_pk,
        data_date,
        CASE WHEN json_type(record, '$.gameType') = 'VARCHAR' THEN record ->> '$.gameType' END AS game_type,
        CASE WHEN json_type(record, '$.homeId') LIKE '%INT' THEN try_cast(record ->> '$.homeId' AS BIGINT) END AS home_id,
        CASE WHEN json_type(record, '$.awayId') LIKE '%INT' THEN try_cast(record ->> '$.awayId' AS BIGINT) END AS away_id,
        CASE WHEN json_type(record, '$.homeScore') LIKE '%INT' THEN try_cast(record ->> '$.homeScore' AS INT) END AS home_score,
        CASE WHEN json_type(record, '$.awayScore') LIKE '%INT' THEN try_cast(record ->> '$.awayScore' AS INT) END AS away_score,
        'feed' AS source,
        received_at,
        delivery_id,
        place
    FROM feed_records
    WHERE entity = 'games' AND game_pk IS NOT NULL
    UNION ALL BY NAME
    SELECT game_pk, data_date, game_type, home_id, away_id, home_score, away_score, 'history' AS source FROM games
)
SELECT * EXCLUDE (received_at, delivery_id, place), count(DISTINCT data_date) OVER (PARTITION BY game_pk) AS n_days
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY game_pk ORDER BY data_date DESC, source, received_at DESC, delivery_id DESC, place DESC
)
