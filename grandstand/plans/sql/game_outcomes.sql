-- Game responses with their parsed body and outcome.
SELECT
    *,
    CASE
        WHEN (status_code = 200 AND json_type(document) = 'OBJECT') IS NOT TRUE THEN 'failed'
        WHEN (document ->> '$.error') = 'Invalid Game PK.' THEN 'invalid'
        ELSE 'saved'
    END AS outcome
FROM (SELECT *, try_cast(body AS JSON) AS document FROM game_responses)
