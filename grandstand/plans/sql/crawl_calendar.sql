-- uses: crawl_span, schedule_documents, current_entries
SELECT
    request_date,
    (SELECT count(*) FROM schedule_responses WHERE request_date = span.request_date) AS n_responses,
    (SELECT count(*) FROM schedule_documents WHERE request_date = span.request_date) AS n_documents,
    (SELECT count(game_pk) FROM current_entries WHERE request_date = span.request_date) AS n_games
FROM crawl_span span
