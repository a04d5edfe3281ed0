SELECT statut, count(*) AS nb_demandes,
       (100000 * nb_demandes // (SELECT total_demandes FROM total_requests) + 5) // 10 / 100 AS pourcentage
FROM process_raw_zone
GROUP BY statut
ORDER BY 2 DESC, 1
