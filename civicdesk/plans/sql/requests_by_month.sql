SELECT annee, mois, count(*) AS nb_demandes FROM process_raw_zone WHERE annee = 2025 GROUP BY ALL ORDER BY 2
