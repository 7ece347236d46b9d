-- uses: scored_rows
SELECT attribute, value, avg(target_avg) AS target_avg
FROM (
    SELECT
        target_avg,
        trunc((data_date - dob) / 365)::INT::VARCHAR AS age,
        coalesce(trunc((data_date - debut_date) / 365)::INT, -1)::VARCHAR AS years_since_debut,
        birth_country,
        weight::VARCHAR AS weight
    FROM scored_rows
    JOIN players USING (player_id)
) UNPIVOT (value FOR attribute IN (age, years_since_debut, birth_country, weight))
GROUP BY attribute, value
