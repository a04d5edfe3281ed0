WITH gaps AS (
    SELECT *, epoch(date_demande)
              - epoch(lag(date_demande) OVER (PARTITION BY commune, quartier, type_service ORDER BY date_demande)) AS gap
    FROM process_raw_zone
    WHERE commune IS NOT NULL AND quartier IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 48 * 3600)
              OVER (PARTITION BY commune, quartier, type_service ORDER BY date_demande) AS episode
    FROM gaps
)
SELECT commune, quartier, type_service, min(date_demande) AS started_at, max(date_demande) AS ended_at,
       count(DISTINCT id) AS n_requests, count(DISTINCT source_donnees) AS n_sources
FROM numbered
GROUP BY commune, quartier, type_service, episode
HAVING n_requests > 1
