WITH days AS (
    SELECT commune, request_day, count(*) AS n, count(*) FILTER (is_closed) AS n_closed
    FROM flagged_requests
    GROUP BY ALL
)
SELECT a.commune, a.request_day, a.n AS n_day,
       (sum(b.n) FILTER (a.request_day - b.request_day < 7))::BIGINT AS n_7_days, sum(b.n)::BIGINT AS n_28_days,
       sum(b.n_closed) / sum(b.n) * 100 AS resolution_28_days
FROM days a
JOIN days b ON a.commune = b.commune AND a.request_day - b.request_day BETWEEN 0 AND 27
GROUP BY 1, 2, 3
