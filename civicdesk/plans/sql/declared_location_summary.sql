-- The service-and-commune summary in its declared schema, less the time of the run.
SELECT row_number() OVER (ORDER BY type_service, commune) AS id,
       * REPLACE (((100000 * demandes_fermees // nombre_demandes + 5) // 10 * 0.01)::DECIMAL(5, 2) AS taux_resolution)
FROM stats_by_type_location
WHERE length(type_service) <= 100 AND length(commune) <= 100
