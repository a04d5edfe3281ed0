SELECT * EXCLUDE (demandes_ouvertes, demandes_fermees)
FROM stats_by_type_location
WHERE nombre_demandes > 10
ORDER BY taux_resolution DESC, type_service, commune
LIMIT 10
