SELECT id, type, commune, date, source_donnees, date_ingestion,
       CASE WHEN date IS NULL THEN 'missing_date' WHEN date_demande IS NULL THEN 'invalid_date'
            ELSE 'missing_type' END AS reason
FROM dated_raw
WHERE type IS NULL OR date_demande IS NULL
