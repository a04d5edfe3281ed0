SELECT a.statut AS from_statut, b.statut AS to_statut, count(*) AS n_transitions,
       count(DISTINCT a.request_key) AS n_requests,
       n_transitions / sum(n_transitions) OVER (PARTITION BY a.statut) AS share,
       avg(epoch_us(b.valid_from) - epoch_us(a.valid_from)) / 3.6e9 AS mean_wait_hours
FROM status_history a
JOIN status_history b ON a.request_key = b.request_key AND b.version_no = a.version_no + 1
GROUP BY a.statut, b.statut
