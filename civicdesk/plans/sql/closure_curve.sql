WITH ages AS (
    SELECT ((epoch_us(coalesce(closed_at, observed_until)) - epoch_us(opened_at)) // 86400000000)::INT AS age_days,
           count(closed_at) AS n_closed, count(*) - count(closed_at) AS n_censored
    FROM request_lives
    GROUP BY 1
), at_risk AS (
    SELECT age_days, (SELECT sum(n_closed + n_censored)::BIGINT FROM ages b WHERE b.age_days >= a.age_days) AS n_at_risk,
           n_closed, n_censored
    FROM ages a
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (ORDER BY age_days) AS unresolved_share FROM at_risk
