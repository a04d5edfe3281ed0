WITH read AS (
    SELECT _id, localisation, if(json_valid(localisation), localisation, NULL) AS as_json,
           CASE WHEN regexp_full_match(localisation, ' *-?\d+(\.\d+)? *, *-?\d+(\.\d+)? *') THEN 'pair'
                WHEN json_type(as_json, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 AND json_type(as_json, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'object'
                WHEN regexp_full_match(localisation, '[A-Za-zÀ-ÿ ]+(\r\n|[\n\r\x85\x{2028}\x{2029}])?') THEN 'name'
                ELSE 'other' END AS value_form,
           CASE value_form WHEN 'pair' THEN string_split(localisation, ',')
                WHEN 'object' THEN [as_json ->> 'lat', as_json ->> 'lon'] END::DOUBLE[] AS point,
           point[1] AS latitude, point[2] AS longitude,
           latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
               AS is_located
    FROM request_docs
    WHERE localisation IS NOT NULL
)
SELECT _id, value_form, if(is_located, latitude, NULL) AS latitude, if(is_located, longitude, NULL) AS longitude
FROM read
