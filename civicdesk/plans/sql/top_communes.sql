SELECT commune, total AS nb_demandes FROM open_closed_by_commune ORDER BY 2 DESC, 1
