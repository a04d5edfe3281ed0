-- Clean requests with the tests that many statements share.
SELECT *, date_demande::DATE AS request_day,
       statut IN ('ouverte', 'open', 'ouvert', 'pending', 'en_cours') AS is_open,
       statut IN ('fermée', 'closed', 'resolu', 'terminé') AS is_closed,
       latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
           AS is_located
FROM process_raw_zone
