SELECT commune, count(*) AS total,
       count(*) FILTER (statut IN ('ouverte', 'open', 'pending')) AS ouvertes,
       count(*) FILTER (statut IN ('closed', 'fermée', 'resolu')) AS fermees
FROM process_raw_zone
WHERE commune IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 10
