WITH timed AS (SELECT *, (epoch_us(closed_at) - epoch_us(opened_at)) / 3.6e9 AS hours FROM request_lives)
SELECT type_service, count(*) AS n_requests, count(hours) AS n_closed, count(*) FILTER (reopened) AS n_reopened,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM timed
GROUP BY ALL
