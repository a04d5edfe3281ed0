WITH folded AS (
    SELECT trim(regexp_replace(lower(strip_accents(type_service)), '[^\pL\pN]+', ' ', 'g'), ' ') AS type_service,
           trim(regexp_replace(lower(strip_accents(commune)), '[^\pL\pN]+', ' ', 'g'), ' ') AS commune,
           trim(regexp_replace(lower(strip_accents(statut)), '[^\pL\pN]+', ' ', 'g'), ' ') AS word,
           word IN ('ouverte', 'open', 'ouvert', 'pending', 'en cours') AS is_open,
           word IN ('fermee', 'closed', 'resolu', 'termine') AS is_closed
    FROM process_raw_zone
)
SELECT type_service, commune, count(*) AS nombre_demandes,
       count(*) FILTER (is_open) AS demandes_ouvertes, count(*) FILTER (is_closed) AS demandes_fermees,
       demandes_fermees / nombre_demandes * 100 AS taux_resolution
FROM folded
WHERE type_service != '' AND commune != ''
GROUP BY type_service, commune
