SELECT type_service, count(*) AS nb_demandes FROM process_raw_zone GROUP BY ALL ORDER BY 2 DESC, 1
