-- uses: schedule_outcomes
SELECT * FROM schedule_outcomes
WHERE saved
QUALIFY row_number() OVER (PARTITION BY league_id, request_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
