-- uses: schedule_documents
WITH charts AS (
    SELECT league_id, request_date, unnest(json_extract(document, '$.wpa[*]')) AS chart
    FROM schedule_documents
    WHERE (document ->> '$.ex') IS NULL
)
SELECT
    league_id,
    request_date,
    CASE WHEN regexp_full_match(chart -> '$.gamePk', '-?[0-9]+|"[0-9]+"') THEN try_cast(chart ->> '$.gamePk' AS BIGINT) END
        AS game_pk,
    try_cast(json_extract(at_bat, '$.homeTeamWinProbability')::VARCHAR AS DOUBLE) AS home_team_win_probability,
    try_cast(json_extract(at_bat, '$.awayTeamWinProbability')::VARCHAR AS DOUBLE) AS away_team_win_probability,
    try_cast(json_extract(at_bat, '$.homeTeamWinProbabilityAdded')::VARCHAR AS DOUBLE) AS home_team_win_probability_added,
    try_cast(json_extract(at_bat, '$.hwp')::VARCHAR AS DOUBLE) AS hwp,
    try_cast(json_extract(at_bat, '$.awp')::VARCHAR AS DOUBLE) AS awp,
    CASE WHEN json_type(at_bat, '$.atBatIndex') LIKE '%INT' THEN try_cast(at_bat ->> '$.atBatIndex' AS BIGINT) END
        AS at_bat_index
FROM (SELECT *, unnest(json_extract(chart, '$.wpaValues[*]')) AS at_bat FROM charts)
