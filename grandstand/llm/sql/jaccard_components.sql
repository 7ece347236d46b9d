-- uses: lowered_texts
WITH RECURSIVE
    words AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered_texts),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
            lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingle
        FROM words
        WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ),
    links AS (
        SELECT shared.doc_id, other_id
        FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
        WHERE 100 * n_shared >= 90 * (a.n_shingles + b.n_shingles - n_shared)
    ),
    reached AS (
        SELECT doc_id, doc_id AS other_id FROM sizes
        UNION
        SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
    )
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
