SELECT id, count(*) AS n_docs, min(_id) AS first_key, max(_id) AS last_key, count(DISTINCT statut) AS n_statuses
FROM harmonized_documents
GROUP BY id
HAVING n_docs > 1
