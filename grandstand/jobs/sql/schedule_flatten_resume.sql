-- uses: schedule_outcomes, schedule_documents, current_entries
SELECT
    league_id,
    request_date,
    fetch_id,
    CASE WHEN earlier_id IS NULL THEN 'added' WHEN earlier_id = fetch_id THEN 'kept' ELSE 'replaced' END AS action,
    (SELECT count(*) FROM current_entries WHERE fetch_id = documents.fetch_id) AS n_games
FROM schedule_documents documents
LEFT JOIN (
    SELECT league_id, request_date, last(fetch_id ORDER BY fetched_at, fetch_id) AS earlier_id
    FROM schedule_outcomes
    WHERE saved AND fetched_at < TIMESTAMP '2021-07-01'
    GROUP BY ALL
) USING (league_id, request_date)
WHERE year(request_date) >= 2002
