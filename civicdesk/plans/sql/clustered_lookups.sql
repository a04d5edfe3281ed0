WITH matched AS (
    SELECT id, date_demande, type_service, commune, statut,
           unnest([if(annee = 2025 AND mois = 3, 'date', NULL), if(type_service = 'éclairage', 'type', NULL),
                   if(statut = 'pending', 'statut', NULL),
                   if(commune = (SELECT commune FROM top_communes ORDER BY nb_demandes DESC, commune LIMIT 1),
                      'commune', NULL)]) AS lookup
    FROM process_raw_zone
)
SELECT lookup, * EXCLUDE (lookup) FROM matched WHERE lookup IS NOT NULL
