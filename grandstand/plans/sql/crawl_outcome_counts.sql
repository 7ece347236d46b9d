-- uses: schedule_outcomes, game_outcomes
SELECT log, outcome, status_code, count(*) AS n_responses
FROM (
    SELECT
        'schedule_responses' AS log,
        CASE
            WHEN saved THEN 'saved'
            WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
            WHEN body IS NULL OR regexp_full_match(body, '\s*') OR json_type(document) IN ('OBJECT', 'NULL') THEN 'empty'
            ELSE 'unreadable'
        END AS outcome,
        status_code
    FROM schedule_outcomes
    UNION ALL
    SELECT 'game_responses', outcome, status_code FROM game_outcomes
)
GROUP BY ALL
