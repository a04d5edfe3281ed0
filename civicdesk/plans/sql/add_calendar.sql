SELECT *, year(date_demande)::INT AS annee, month(date_demande)::INT AS mois, dayname(date_demande) AS jour_semaine
FROM cast_request_date
