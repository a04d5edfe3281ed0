WITH shapes AS (
    SELECT date_trunc('month', sent_at)::DATE AS month_start, list_sort(list_distinct(json_keys(document))) AS names
    FROM feed_objects
)
SELECT month_start, coalesce(array_to_string(names, ','), '') AS shape, count(*) AS n_docs,
       n_docs / sum(n_docs) OVER (PARTITION BY month_start) AS share,
       month_start = min(month_start) OVER (PARTITION BY names) AS is_new,
       coalesce(array_to_string([name FOR name IN names IF name NOT IN (
           '_id', 'request_id', 'ref', 'id', 'event', 'type', 'type_demande', 'service', 'category', 'service_type',
           'city', 'location', 'localisation', 'district', 'created_at', 'date_creation', 'event_date', 'created',
           'date_signalement', 'status', 'statut', 'state')], ','), '') AS unread_members
FROM shapes
GROUP BY month_start, names
