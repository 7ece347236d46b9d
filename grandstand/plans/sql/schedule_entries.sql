-- The game entries of all saved schedule responses; game_pk is null unless it is an integer other than 0.
-- uses: schedule_outcomes
WITH days AS (
    SELECT fetch_id, fetched_at, league_id, request_date, unnest(days) AS day, generate_subscripts(days, 1) AS day_place
    FROM (SELECT *, json_extract(document, '$.schedule.dates[*]') AS days FROM schedule_outcomes WHERE saved)
), entries AS (
    SELECT * EXCLUDE (day, games), day ->> '$.date' AS date, unnest(games) AS game, generate_subscripts(games, 1) AS place
    FROM (SELECT *, json_extract(day, '$.games[*]') AS games FROM days)
)
SELECT
    *,
    nullif(CASE WHEN json_type(game, '$.gamePk') LIKE '%INT' THEN try_cast(game ->> '$.gamePk' AS BIGINT) END, 0) AS game_pk,
    game ->> '$.status.abstractGameState' AS game_state,
    CASE WHEN json_type(game, '$.teams.home.score') LIKE '%INT' THEN (game ->> '$.teams.home.score')::BIGINT END AS home_score,
    CASE WHEN json_type(game, '$.teams.away.score') LIKE '%INT' THEN (game ->> '$.teams.away.score')::BIGINT END AS away_score
FROM entries
