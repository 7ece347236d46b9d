-- The feed with each delivery's day, null unless feed_date is a date written as yyyyMMdd.
SELECT
    *,
    CASE WHEN regexp_full_match(feed_date, '[0-9]{8}') THEN try_strptime(feed_date, '%Y%m%d')::DATE END AS data_date
FROM daily_feed
