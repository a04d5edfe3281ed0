WITH texts AS (
    SELECT _id, event.timestamp AS millis, unnest(range(7)) AS precedence,
           unnest(['event.timestamp', 'created_at', 'date_creation', 'event_date', 'created', 'date_signalement',
                   'date']) AS field_path,
           regexp_extract(unnest([NULL, created_at, date_creation, event_date, created, date_signalement, date]),
                          '^ *([^ T]*)', 1) AS text
    FROM request_docs
    WHERE _id IN (SELECT _id FROM harmonized_documents WHERE date IS NULL)
), attempts AS (
    SELECT *, CASE WHEN precedence = 0 AND millis BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(millis)
                   WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%d/%m/%Y')
                   WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(text, '%Y-%m-%d')
                   WHEN regexp_full_match(text, '\d{4}/\d\d?/\d\d?') THEN try_strptime(text, '%Y/%m/%d')
              END::DATE AS found
    FROM texts
)
SELECT _id, arg_min(found, precedence) FILTER (year(found) > 0) AS recovered_date,
       arg_min(field_path, precedence) FILTER (year(found) > 0) AS field_path
FROM attempts
GROUP BY _id
