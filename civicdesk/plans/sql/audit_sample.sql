SELECT commune, id, (row_number() OVER (PARTITION BY commune ORDER BY md5('audit:' || id), id))::INT AS draw_no,
       count(*) OVER (PARTITION BY commune) AS n_population, n_population / least(n_population, 20) AS weight
FROM (SELECT DISTINCT commune, id FROM flagged_requests WHERE is_closed AND commune IS NOT NULL)
QUALIFY draw_no <= 20
