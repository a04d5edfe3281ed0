SELECT id, statut, CASE WHEN is_open THEN 'open' WHEN is_closed THEN 'closed' ELSE 'other' END AS status_class
FROM flagged_requests
