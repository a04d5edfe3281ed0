SELECT * FROM stats_by_type_location ORDER BY nombre_demandes DESC, type_service, commune LIMIT 10
