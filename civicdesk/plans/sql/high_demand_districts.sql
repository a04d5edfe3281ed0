WITH ranked AS (
    SELECT commune, quartier, row_number() OVER busiest AS rank_no, count(*) AS n_requests,
           count(*) FILTER (is_open) AS n_open, sum(count(*)) OVER busiest / sum(count(*)) OVER () AS cumulative_share
    FROM flagged_requests
    WHERE commune IS NOT NULL AND quartier IS NOT NULL
    GROUP BY commune, quartier
    WINDOW busiest AS (ORDER BY count(*) DESC, commune, quartier)
)
SELECT * FROM ranked WHERE rank_no <= (SELECT min(rank_no) FROM ranked WHERE cumulative_share >= 0.5)
