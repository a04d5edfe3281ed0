-- The request table in its declared schema, less the time of the run.
SELECT * REPLACE (latitude::VARCHAR::DECIMAL(10, 7) AS latitude, longitude::VARCHAR::DECIMAL(10, 7) AS longitude)
FROM process_raw_zone
WHERE length(id) <= 255 AND greatest(length(type_service), length(commune), length(quartier)) <= 100
  AND greatest(length(statut), length(source_donnees)) <= 50
  AND greatest(abs(latitude), abs(longitude), 0) < 999.99999995
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY date_ingestion DESC, date_demande DESC, statut DESC, type_service DESC, commune DESC NULLS LAST,
             quartier DESC NULLS LAST, source_donnees DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST
) = 1
