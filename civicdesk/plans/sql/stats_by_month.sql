SELECT annee, mois, type_service, count(*) AS nombre_demandes
FROM process_raw_zone
GROUP BY ALL
