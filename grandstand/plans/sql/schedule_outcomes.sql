-- Schedule responses with their parsed body and whether it is a document.
SELECT *, (status_code = 200 AND json_type(document) = 'OBJECT' AND len(json_keys(document)) > 0) IS TRUE AS saved
FROM (SELECT *, try_cast(body AS JSON) AS document FROM schedule_responses)
