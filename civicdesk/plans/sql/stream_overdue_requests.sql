SELECT request_key, opened_at, opened_at + INTERVAL 720 HOUR AS due_at, closed_at, last_statut
FROM request_lives
WHERE due_at < observed_until AND (closed_at IS NULL OR closed_at > due_at)
