-- uses: scored_rows
SELECT month(data_date)::INT AS month, quarter(data_date)::INT AS quarter, avg(COLUMNS('^target[1-4]'))
FROM scored_rows
GROUP BY 1, 2
