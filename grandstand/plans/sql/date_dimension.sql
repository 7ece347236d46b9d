SELECT
    data_date,
    year(data_date)::INT AS year,
    quarter(data_date)::INT AS quarter,
    month(data_date)::INT AS month,
    (data_date BETWEEN regular_season_start_date AND post_season_end_date) IS TRUE AS in_season,
    CASE
        WHEN data_date < pre_season_start_date THEN 'Offseason'
        WHEN data_date < regular_season_start_date THEN 'Preseason'
        WHEN data_date <= last_date_1st_half THEN 'Reg Season 1st Half'
        WHEN data_date < first_date_2nd_half THEN 'All-Star Break'
        WHEN data_date <= regular_season_end_date THEN 'Reg Season 2nd Half'
        WHEN data_date < post_season_start_date THEN 'Between Reg and Postseason'
        WHEN data_date <= post_season_end_date THEN 'Postseason'
        WHEN data_date > post_season_end_date THEN 'Offseason'
    END AS season_part
FROM (SELECT DISTINCT data_date FROM engagement)
JOIN seasons ON season_year = year(data_date)
