WITH days AS (
    SELECT commune, type_service, request_day, count(*) AS n FROM flagged_requests WHERE commune IS NOT NULL GROUP BY ALL
), baselines AS (
    SELECT a.*, coalesce(sum(b.n), 0) AS total, 28 * coalesce(sum(b.n * b.n), 0) - total * total AS spread
    FROM days a
    LEFT JOIN days b ON a.commune = b.commune AND a.type_service = b.type_service
                    AND a.request_day - b.request_day BETWEEN 1 AND 28
    WHERE a.n >= 5
    GROUP BY 1, 2, 3, 4
)
SELECT commune, type_service, request_day, n AS n_requests, total / 28 AS baseline_mean,
       sqrt(spread) / 28 AS baseline_stddev
FROM baselines
WHERE 28 * n > total AND (28 * n - total) * (28 * n - total) > 9 * spread
