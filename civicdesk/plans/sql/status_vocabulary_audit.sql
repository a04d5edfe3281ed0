SELECT statut, count(*) AS n_requests,
       CASE WHEN bool_or(is_open) THEN 'open' WHEN bool_or(is_closed) THEN 'closed' ELSE 'other' END AS summary_class,
       CASE WHEN statut IN ('ouverte', 'open', 'pending') THEN 'open'
            WHEN statut IN ('closed', 'fermée', 'resolu') THEN 'closed' ELSE 'other' END AS report_class,
       trim(regexp_replace(lower(strip_accents(statut)), '[^\pL\pN]+', ' ', 'g'), ' ') AS folded,
       CASE WHEN folded IN ('ouverte', 'open', 'ouvert', 'pending', 'en cours') THEN 'open'
            WHEN folded IN ('fermee', 'closed', 'resolu', 'termine') THEN 'closed' ELSE 'other' END AS folded_class
FROM flagged_requests
GROUP BY statut
