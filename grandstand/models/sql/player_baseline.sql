-- uses: scored_rows
SELECT
    player_id,
    0.85 * (avg(target1) + median(target1)) / 2 AS target1,
    0.85 * (avg(target2) + median(target2)) / 2 AS target2,
    0.85 * (avg(target3) + median(target3)) / 2 AS target3,
    0.85 * (avg(target4) + median(target4)) / 2 AS target4
FROM scored_rows
GROUP BY player_id
