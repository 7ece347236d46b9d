-- The feed's last word on each player and day.
-- uses: feed_records
SELECT
    data_date,
    player_id,
    try_cast(json_extract(record, '$.target1')::VARCHAR AS DOUBLE) AS target1,
    try_cast(json_extract(record, '$.target2')::VARCHAR AS DOUBLE) AS target2,
    try_cast(json_extract(record, '$.target3')::VARCHAR AS DOUBLE) AS target3,
    try_cast(json_extract(record, '$.target4')::VARCHAR AS DOUBLE) AS target4
FROM feed_records
WHERE entity = 'engagement' AND player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY data_date, player_id ORDER BY received_at DESC, delivery_id DESC, place DESC) = 1
