SELECT *
FROM process_raw_zone
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY date_ingestion DESC, date_demande DESC, statut DESC, type_service DESC, commune DESC NULLS LAST,
             quartier DESC NULLS LAST, source_donnees DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST
) = 1
