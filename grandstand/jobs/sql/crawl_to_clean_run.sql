-- uses: schedule_documents, current_entries, flat_games, game_flatten_csv
WITH listed AS (SELECT DISTINCT request_date, game_pk FROM current_entries WHERE game_pk IS NOT NULL)
SELECT
    *,
    (SELECT count(*) FROM schedule_documents WHERE request_date = days.request_date) AS n_documents,
    (SELECT count(*) FROM listed WHERE request_date = days.request_date) AS n_listed,
    (SELECT count(*) FROM listed NATURAL JOIN flat_games WHERE request_date = days.request_date) AS n_landed,
    (SELECT count(*) FROM listed NATURAL JOIN game_flatten_csv WHERE request_date = days.request_date) AS n_flattened
FROM (SELECT request_date, count(DISTINCT league_id) AS n_requests FROM schedule_responses GROUP BY request_date) days
