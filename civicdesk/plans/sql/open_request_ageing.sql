WITH ages AS (
    SELECT commune, greatest((SELECT max(date_ingestion)::DATE FROM dated_raw) - date_demande::DATE, 0) AS age
    FROM merge_latest_requests
    WHERE statut IN ('ouverte', 'open', 'ouvert', 'pending', 'en_cours')
)
SELECT commune, count(*) AS n_open, count(*) FILTER (age < 8) AS n_0_7, count(*) FILTER (age >= 8 AND age < 31) AS n_8_30,
       count(*) FILTER (age >= 31 AND age < 91) AS n_31_90, count(*) FILTER (age >= 91) AS n_over_90,
       max(age)::INT AS max_age_days
FROM ages
GROUP BY ALL
