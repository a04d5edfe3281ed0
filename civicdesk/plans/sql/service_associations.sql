WITH sightings AS (
    SELECT DISTINCT commune, quartier, date_trunc('week', date_demande) AS week, type_service
    FROM process_raw_zone
    WHERE commune IS NOT NULL AND quartier IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY type_service) AS n FROM sightings
)
SELECT a.type_service AS type_a, b.type_service AS type_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       n_both * (SELECT count(DISTINCT (commune, quartier, week)) FROM sightings) / (a.n * b.n) AS lift
FROM counted a
JOIN counted b USING (commune, quartier, week)
WHERE a.type_service < b.type_service
GROUP BY 1, 2, 4, 5
