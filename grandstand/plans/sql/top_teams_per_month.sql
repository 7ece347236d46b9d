-- uses: listed_rows
SELECT
    month_start,
    month(month_start) || '_' || year(month_start) AS month_yr,
    (row_number() OVER (PARTITION BY month_start ORDER BY round(target_avg, 9) DESC, team_name))::INT AS rank,
    team_name,
    target_avg
FROM (
    SELECT date_trunc('month', data_date)::DATE AS month_start, team_name, avg(target_avg) AS target_avg
    FROM listed_rows
    WHERE target_avg IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 10
