SELECT grouping(annee) = 1 AS all_years, grouping(type_service) = 1 AS all_types,
       grouping(commune) = 1 AS all_communes, annee, type_service, commune, count(*) AS nombre_demandes,
       count(*) FILTER (is_open) AS demandes_ouvertes, count(*) FILTER (is_closed) AS demandes_fermees,
       demandes_fermees / nombre_demandes * 100 AS taux_resolution
FROM flagged_requests
GROUP BY CUBE (annee, type_service, commune)
HAVING count(*) > 0
