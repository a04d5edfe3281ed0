WITH unplaced AS (
    SELECT id, latitude, longitude FROM raw_requests
    WHERE commune IS NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), centres AS (
    SELECT * FROM commune_registry
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), nearest AS (
    SELECT r.latitude, r.longitude, commune_id, commune,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.latitude - r.latitude) / 2), 2)
               + cos(radians(r.latitude)) * cos(radians(c.latitude))
               * pow(sin(radians(c.longitude - r.longitude) / 2), 2)))) AS distance_km
    FROM unplaced r, centres c
    WHERE distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY r.latitude, r.longitude ORDER BY distance_km, commune_id) = 1
)
SELECT id, latitude, longitude, commune_id, commune, distance_km
FROM unplaced LEFT JOIN nearest USING (latitude, longitude)
