-- uses: scored_rows, date_dimension
SELECT season_part, avg(target_avg) AS target_avg
FROM scored_rows
JOIN date_dimension USING (data_date)
WHERE season_part IS NOT NULL
GROUP BY season_part
