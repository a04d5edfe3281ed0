SELECT type_service, source_donnees, count(*) AS nombre_demandes,
       count(*) FILTER (is_open) AS demandes_ouvertes, count(*) FILTER (is_closed) AS demandes_fermees
FROM flagged_requests
GROUP BY ALL
