-- The non-null cells of the feed; records is null unless the cell is a JSON array of objects.
-- uses: deliveries
SELECT
    delivery_id,
    received_at,
    data_date,
    column_name,
    CASE WHEN json_type(parsed) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(parsed, '$[*]'))
        THEN json_extract(parsed, '$[*]')
    END AS records
FROM (
    SELECT *, try_cast(cell AS JSON) AS parsed
    FROM deliveries UNPIVOT (cell FOR column_name IN (COLUMNS('_json$')))
)
