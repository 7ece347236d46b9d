-- uses: deliveries, feed_records
SELECT
    data_date,
    n_players,
    n_deliveries,
    CASE
        WHEN first_record >= TIMESTAMP '2022-09-01' THEN 'added'
        WHEN last_delivery >= TIMESTAMP '2022-09-01' THEN 'rebuilt'
        ELSE 'kept'
    END AS action
FROM (
    SELECT data_date, count(DISTINCT player_id) AS n_players, min(received_at) AS first_record
    FROM feed_records
    WHERE entity = 'engagement'
    GROUP BY data_date
)
JOIN (SELECT data_date, count(*) AS n_deliveries, max(received_at) AS last_delivery FROM deliveries GROUP BY data_date)
    USING (data_date)
