-- uses: current_entries
SELECT DISTINCT
    request_date,
    crawl.game_pk,
    crawl.home_score AS crawl_home_score,
    crawl.away_score AS crawl_away_score,
    games.home_score,
    games.away_score,
    CASE
        WHEN games.game_pk IS NULL THEN 'missing'
        WHEN crawl.home_score IS DISTINCT FROM games.home_score THEN 'different'
        WHEN crawl.away_score IS DISTINCT FROM games.away_score THEN 'different'
        ELSE 'same'
    END AS verdict
FROM current_entries crawl
LEFT JOIN games ON games.game_pk = crawl.game_pk AND data_date = request_date
WHERE crawl.game_pk IS NOT NULL AND game_state = 'Final'
