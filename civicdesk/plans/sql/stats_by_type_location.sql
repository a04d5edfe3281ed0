SELECT type_service, commune, count(*) AS nombre_demandes,
       count(*) FILTER (is_open) AS demandes_ouvertes, count(*) FILTER (is_closed) AS demandes_fermees,
       demandes_fermees / nombre_demandes * 100 AS taux_resolution
FROM flagged_requests
WHERE commune IS NOT NULL
GROUP BY type_service, commune
