-- uses: scored_rows
SELECT data_date, player_id, target, value
FROM scored_rows UNPIVOT (value FOR target IN (target1, target2, target3, target4))
