-- The deliveries whose document is a JSON object.
SELECT feed_id, timezone('UTC', sent_at) AS sent_at, if(json_valid(doc), doc, NULL)::JSON AS document
FROM request_feed
WHERE json_type(document) = 'OBJECT'
