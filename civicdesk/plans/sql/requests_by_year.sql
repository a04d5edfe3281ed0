SELECT annee, count(*) AS nb_demandes FROM process_raw_zone GROUP BY ALL ORDER BY 1 DESC
