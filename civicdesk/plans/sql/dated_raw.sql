-- Raw rows with their time parsed, or null; times are UTC wall-clock values.
SELECT * REPLACE (timezone('UTC', date_ingestion) AS date_ingestion),
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND date >= '0001'
            THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS date_demande
FROM raw_requests
