SELECT a.annee, a.mois, a.type_service, a.nombre_demandes AS n_requests,
       max(if(b.annee * 12 + b.mois = a.annee * 12 + a.mois - 1, b.nombre_demandes, 0)) AS n_previous_month,
       max(if(b.annee = a.annee - 1 AND b.mois = a.mois, b.nombre_demandes, 0)) AS n_previous_year,
       100 * (n_requests - n_previous_month) / nullif(n_previous_month, 0) AS month_growth_pct,
       100 * (n_requests - n_previous_year) / nullif(n_previous_year, 0) AS year_growth_pct,
       (sum(b.nombre_demandes) FILTER (b.annee = a.annee AND b.mois <= a.mois))::BIGINT AS n_year_to_date
FROM stats_by_month a
JOIN stats_by_month b USING (type_service)
GROUP BY 1, 2, 3, 4
