-- One row per document and source field: what was sent, and the value it gives if it is usable.
WITH listed AS (
    SELECT _id, unnest([
        ['id', 'event.id', event.id], ['id', 'request_id', request_id], ['id', '_id', _id], ['id', 'ref', ref],
        ['id', 'id', id],
        ['type', 'event.payload.type', event.payload.type], ['type', 'type', type],
        ['type', 'type_demande', type_demande], ['type', 'service', service], ['type', 'category', category],
        ['type', 'service_type', service_type],
        ['commune', 'event.payload.commune', event.payload.commune], ['commune', 'city', city],
        ['commune', 'location.commune', location.commune], ['commune', 'localisation', localisation],
        ['quartier', 'event.payload.quartier', event.payload.quartier], ['quartier', 'district', district],
        ['date', 'event.timestamp', event.timestamp::VARCHAR], ['date', 'created_at', created_at, '%d/%m/%Y'],
        ['date', 'date_creation', date_creation, '%Y-%m-%d'], ['date', 'event_date', event_date, '%Y/%m/%d'],
        ['date', 'created', created, '%Y-%m-%d'], ['date', 'date_signalement', date_signalement, '%Y-%m-%d'],
        ['statut', 'status', status], ['statut', 'statut', statut], ['statut', 'state', state]
    ]) AS entry, unnest(range(26)) AS precedence
    FROM request_docs
), parsed AS (
    SELECT _id, precedence, entry[1] AS target, entry[2] AS field_path, entry[3] AS sent, entry[4] AS day_format,
           try_strptime(sent, ['%d/%m/%Y', '%Y-%m-%d', '%Y/%m/%d']) AS as_day
    FROM listed
)
SELECT _id, precedence, target, field_path, sent,
       CASE WHEN field_path = 'localisation' THEN
                if(regexp_full_match(sent, '[A-Za-zÀ-ÿ ]+(\r\n|[\n\r\x85\x{2028}\x{2029}])?'), sent, NULL)
            WHEN field_path = 'event.timestamp' THEN
                CASE WHEN sent::BIGINT BETWEEN -62135596800 AND 253402300799
                     THEN make_timestamp(sent::BIGINT * 1000000)::VARCHAR END
            WHEN target = 'date' THEN
                if(year(as_day) > 0 AND sent = replace(replace(replace(day_format, '%Y', strftime(as_day, '%Y')),
                   '%m', strftime(as_day, '%m')), '%d', strftime(as_day, '%d')), as_day::VARCHAR, NULL)
            ELSE sent END AS value
FROM parsed
