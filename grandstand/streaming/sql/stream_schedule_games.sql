-- uses: schedule_entries
SELECT game_pk, request_date, fetch_id, game_state, home_score, away_score
FROM schedule_entries
WHERE game_pk IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY game_pk ORDER BY request_date DESC, fetched_at DESC, fetch_id DESC, day_place DESC, place DESC
)
