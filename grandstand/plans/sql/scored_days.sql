-- uses: scored_rows
SELECT DISTINCT * FROM scored_rows
