-- uses: feed_records
SELECT
    entity,
    field,
    count(*) AS n_present,
    count(*) FILTER (kind = 'NULL') AS n_null,
    (SELECT count(*) FROM feed_records WHERE entity = fields.entity) - count(*) AS n_absent,
    min(data_date) AS first_date,
    max(data_date) AS last_date
FROM (
    SELECT entity, data_date, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS kind FROM feed_records
) fields
GROUP BY entity, field
