-- uses: scored_rows
SELECT data_date, avg(COLUMNS('^target')) FROM scored_rows GROUP BY data_date
