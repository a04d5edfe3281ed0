SELECT date_ingestion::DATE AS ingestion_day, source_donnees, count(*) AS n_total,
       count(type) AS n_with_type, count(commune) AS n_with_commune
FROM dated_raw
GROUP BY ALL
