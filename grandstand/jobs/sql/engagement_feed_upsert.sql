-- uses: scored_days, feed_targets
SELECT
    data_date,
    player_id,
    CASE WHEN fed.player_id IS NULL THEN history.target1 ELSE fed.target1 END AS target1,
    CASE WHEN fed.player_id IS NULL THEN history.target2 ELSE fed.target2 END AS target2,
    CASE WHEN fed.player_id IS NULL THEN history.target3 ELSE fed.target3 END AS target3,
    CASE WHEN fed.player_id IS NULL THEN history.target4 ELSE fed.target4 END AS target4,
    CASE
        WHEN history.player_id IS NULL THEN 'inserted'
        WHEN fed.player_id IS NULL THEN 'unchanged'
        WHEN [fed.target1, fed.target2, fed.target3, fed.target4]
            IS DISTINCT FROM [history.target1, history.target2, history.target3, history.target4] THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM scored_days history
FULL JOIN feed_targets fed USING (data_date, player_id)
