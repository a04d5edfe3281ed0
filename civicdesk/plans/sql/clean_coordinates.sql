WITH area AS (
    SELECT min(latitude) FILTER (isfinite(latitude)) - 0.5 AS south,
           max(latitude) FILTER (isfinite(latitude)) + 0.5 AS north,
           min(longitude) FILTER (isfinite(longitude)) - 0.5 AS west,
           max(longitude) FILTER (isfinite(longitude)) + 0.5 AS east
    FROM commune_registry
), judged AS (
    SELECT id, date_ingestion, latitude AS y, longitude AS x,
           CASE WHEN y IS NULL AND x IS NULL THEN 'missing' WHEN y IS NULL OR x IS NULL THEN 'incomplete'
                WHEN y = 0 AND x = 0 THEN 'zero'
                WHEN y BETWEEN south AND north AND x BETWEEN west AND east THEN 'ok'
                WHEN x BETWEEN south AND north AND y BETWEEN west AND east THEN 'swapped'
                WHEN y / 1e6 BETWEEN south AND north AND x / 1e6 BETWEEN west AND east THEN 'scaled'
                ELSE 'outside' END AS verdict
    FROM dated_raw, area
)
SELECT id, date_ingestion, verdict,
       CASE verdict WHEN 'ok' THEN y WHEN 'swapped' THEN x WHEN 'scaled' THEN y / 1e6 END AS latitude,
       CASE verdict WHEN 'ok' THEN x WHEN 'swapped' THEN y WHEN 'scaled' THEN x / 1e6 END AS longitude
FROM judged
