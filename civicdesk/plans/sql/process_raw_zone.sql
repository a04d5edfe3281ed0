SELECT id, date_demande, type AS type_service, commune, quartier, latitude, longitude, statut,
       source_donnees, date_ingestion, year(date_demande)::INT AS annee, month(date_demande)::INT AS mois,
       dayname(date_demande) AS jour_semaine
FROM dated_raw
WHERE type IS NOT NULL AND date_demande IS NOT NULL
