WITH judged AS (
    SELECT type IS NOT NULL AND date_demande IS NOT NULL AS kept,
           row_number() OVER (PARTITION BY id ORDER BY kept DESC) > 1 AS id_unique,
           date_demande IS NULL AS date_not_null, type IS NULL AS type_not_null,
           length(id) > 255 AS id_length, length(type) > 100 AS type_length,
           length(commune) > 100 AS commune_length, length(quartier) > 100 AS quartier_length,
           length(statut) > 50 AS statut_length, length(source_donnees) > 50 AS source_length,
           abs(latitude) >= 999.99999995 AS latitude_precision, abs(longitude) >= 999.99999995 AS longitude_precision
    FROM dated_raw
)
SELECT rule_name, count(*) FILTER (broken) AS raw_violations, count(*) FILTER (broken AND kept) AS clean_violations
FROM judged UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (kept))))
GROUP BY ALL
