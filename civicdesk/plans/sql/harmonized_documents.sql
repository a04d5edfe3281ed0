-- The harmonized columns of each document.
SELECT _id,
       arg_min(value, precedence) FILTER (target = 'id') AS id,
       arg_min(value, precedence) FILTER (target = 'type') AS type,
       arg_min(value, precedence) FILTER (target = 'commune') AS commune,
       arg_min(value, precedence) FILTER (target = 'quartier') AS quartier,
       arg_min(value, precedence) FILTER (target = 'date') AS date,
       coalesce(arg_min(value, precedence) FILTER (target = 'statut'), 'ouverte') AS statut
FROM field_candidates
GROUP BY _id
