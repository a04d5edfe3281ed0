-- Each request's first, closing and last report.
SELECT request_key, first(type_service ORDER BY report_no) AS type_service, min(sent_at) AS opened_at,
       min(sent_at) FILTER (is_closed) AS closed_at, last(statut ORDER BY report_no) AS last_statut,
       max(report_no) FILTER (is_open) > min(report_no) FILTER (is_closed) AS reopened,
       (SELECT timezone('UTC', max(sent_at)) FROM request_feed) AS observed_until
FROM feed_reports
GROUP BY request_key
