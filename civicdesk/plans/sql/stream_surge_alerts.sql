WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, date_demande) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM process_raw_zone
    WHERE commune IS NOT NULL AND quartier IS NOT NULL
)
SELECT commune, quartier, type_service, window_start, count(DISTINCT id) AS n_requests
FROM windowed
GROUP BY ALL
HAVING n_requests >= 5
