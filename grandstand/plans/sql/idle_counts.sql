-- uses: scored_days
WITH flagged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM player_box_scores b
        WHERE b.data_date = e.data_date AND b.player_id = e.player_id AND b.team_id IS NOT NULL
    ) AS gameday
    FROM scored_days e
), spells AS (
    SELECT *, sum(gameday::INT) OVER (PARTITION BY player_id ORDER BY data_date) AS games_so_far FROM flagged
)
SELECT
    *,
    (sum((NOT gameday)::INT) OVER (PARTITION BY player_id, games_so_far ORDER BY data_date))::INT AS days_since_last_game
FROM spells
