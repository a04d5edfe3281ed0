WITH RECURSIVE points AS (
    SELECT * FROM flagged_requests WHERE is_located
), links AS MATERIALIZED (
    SELECT DISTINCT a.id AS source, b.id AS target
    FROM (SELECT *, request_day + unnest([-1, 0, 1]) AS near_day FROM points) a
    JOIN points b ON a.type_service = b.type_service AND a.near_day = b.request_day
    WHERE abs(epoch(a.date_demande) - epoch(b.date_demande)) <= 86400
      AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 0.1
), reached AS (
    SELECT id, id AS origin FROM points
    UNION
    SELECT target, origin FROM reached JOIN links ON source = id WHERE origin < target
)
SELECT id, min(origin) AS incident_id, count(*) OVER (PARTITION BY min(origin)) AS incident_size
FROM reached
GROUP BY id
