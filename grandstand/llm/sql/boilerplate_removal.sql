WITH
    lines AS (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    ),
    judged AS (
        SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]')
            AND count(DISTINCT [source]) OVER (PARTITION BY trim(line, ' ' || chr(9) || chr(13)))
                >= CASE WHEN len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) >= 3 THEN 5 ELSE 10 END AS is_cut
        FROM lines
    ),
    cleaned AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_cut), '') AS rest,
            count(*) FILTER (is_cut) AS n_cut
        FROM judged
        GROUP BY doc_id
    )
SELECT doc_id, rest AS text, lang, source, length(rest) AS n_chars, coalesce(n_cut, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
