-- The deliveries that name a request and its status, numbered in each request's order.
WITH stated AS (
    SELECT feed_id, sent_at,
           [v ->> '$' FOR v IN json_extract(document, ['$._id', '$.event.id', '$.request_id'])
            IF json_type(v) IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND v::VARCHAR NOT IN ('""', '0')][1] AS request_key,
           [v ->> '$' FOR v IN json_extract(document, ['$.status', '$.statut', '$.state'])
            IF json_type(v) = 'VARCHAR'][1] AS statut,
           [v ->> '$' FOR v IN json_extract(document, ['$.event.payload.type', '$.type', '$.type_demande', '$.service',
                                                       '$.category', '$.service_type'])
            IF json_type(v) = 'VARCHAR'][1] AS type_service
    FROM feed_objects
)
SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY sent_at, feed_id) AS report_no,
       statut IN ('ouverte', 'open', 'ouvert', 'pending', 'en_cours') AS is_open,
       statut IN ('fermée', 'closed', 'resolu', 'terminé') AS is_closed
FROM stated
WHERE request_key IS NOT NULL AND statut IS NOT NULL
