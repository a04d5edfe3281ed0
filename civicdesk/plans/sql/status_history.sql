WITH islands AS (
    SELECT *, report_no - row_number() OVER (PARTITION BY request_key, statut ORDER BY report_no) AS island
    FROM feed_reports
)
SELECT request_key, (row_number() OVER runs)::INT AS version_no, statut, min(sent_at) AS valid_from,
       lead(min(sent_at)) OVER runs AS valid_to, count(*) AS n_reports
FROM islands
GROUP BY request_key, statut, island
WINDOW runs AS (PARTITION BY request_key ORDER BY min(report_no))
