WITH rated AS (
    SELECT *, avg(100 * is_closed::INT) OVER (PARTITION BY annee, type_service) AS service_rate
    FROM flagged_requests
    WHERE commune IS NOT NULL
), communes AS (
    SELECT annee, commune, count(*) AS n_requests, count(*) FILTER (is_closed) / count(*) * 100 AS taux_resolution,
           favg(service_rate) AS expected_rate
    FROM rated
    GROUP BY annee, commune
    HAVING n_requests > 10
)
SELECT a.*, (rank() OVER (PARTITION BY a.annee ORDER BY a.taux_resolution DESC))::INT AS rank_no,
       b.taux_resolution AS previous_rate
FROM communes a
LEFT JOIN communes b ON a.commune = b.commune AND b.annee = a.annee - 1
