WITH owners AS (
    SELECT commune, min(commune_id) AS commune_id FROM commune_registry GROUP BY ALL
), counts AS (
    SELECT commune_id, count(*) AS n FROM process_raw_zone JOIN owners USING (commune) GROUP BY ALL
), communes AS (
    SELECT *, coalesce(n, 0) AS n_requests FROM commune_registry LEFT JOIN counts USING (commune_id)
), regions AS (
    SELECT region_name, 1000 * sum(n_requests) / sum(population) AS region_per_thousand
    FROM communes
    WHERE population > 0
    GROUP BY ALL
)
SELECT commune_id, commune, region_name, n_requests,
       if(population > 0, 1000 * n_requests / population, NULL) AS per_thousand, region_per_thousand
FROM communes LEFT JOIN regions USING (region_name)
