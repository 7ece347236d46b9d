SELECT DATE '1901-01-01' + unnest(range(last_day - DATE '1901-01-01' + 1))::INT AS request_date
FROM (SELECT max(request_date) AS last_day FROM schedule_responses)
