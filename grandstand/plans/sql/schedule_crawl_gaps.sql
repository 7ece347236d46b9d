-- uses: crawl_span, schedule_outcomes
WITH open_days AS (
    SELECT *, request_date - (row_number() OVER (PARTITION BY league_id ORDER BY request_date))::INT AS island
    FROM (
        SELECT league_id, unnest((SELECT list(request_date) FROM crawl_span)) AS request_date
        FROM (SELECT DISTINCT league_id FROM schedule_responses)
    )
    LEFT JOIN (SELECT league_id, request_date, bool_or(saved) AS done FROM schedule_outcomes GROUP BY ALL)
        USING (league_id, request_date)
    WHERE done IS NOT TRUE
)
SELECT league_id, min(request_date) AS gap_start, max(request_date) AS gap_end, count(*) AS n_days, count(done) AS n_tried
FROM open_days
GROUP BY league_id, island
