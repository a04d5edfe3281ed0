SELECT annee, mois, type_service, count(*) AS nombre_demandes,
       count(*) FILTER (date_ingestion >= '2025-10-01') AS n_added,
       sum(n_added) OVER (PARTITION BY annee, mois) > 0 AS month_rewritten
FROM process_raw_zone
GROUP BY annee, mois, type_service
