WITH steps AS (
    SELECT *, lag(is_open, 1, false) OVER request AS was_open, lead(sent_at) OVER request AS replaced_at
    FROM feed_reports
    WINDOW request AS (PARTITION BY request_key ORDER BY report_no)
), flows AS (
    SELECT sent_at::DATE AS report_day, count(*) FILTER (is_open AND NOT was_open) AS n_entered,
           count(*) FILTER (was_open AND NOT is_open) AS n_left
    FROM steps
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM steps
           WHERE is_open AND sent_at::DATE <= report_day AND coalesce(replaced_at, 'infinity')::DATE > report_day
          ) AS backlog
FROM flows
