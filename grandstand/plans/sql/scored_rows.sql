-- Engagement rows with null for NaN and with their score.
SELECT *, list_avg([target1, target2, target3, target4]) AS target_avg
FROM (
    SELECT
        data_date,
        player_id,
        CASE WHEN NOT isnan(target1) THEN target1 END AS target1,
        CASE WHEN NOT isnan(target2) THEN target2 END AS target2,
        CASE WHEN NOT isnan(target3) THEN target3 END AS target3,
        CASE WHEN NOT isnan(target4) THEN target4 END AS target4
    FROM engagement
)
