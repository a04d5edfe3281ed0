SELECT * FROM stats_by_month WHERE annee = 2025 ORDER BY mois DESC, nombre_demandes DESC, type_service
