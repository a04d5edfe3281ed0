SELECT commune, (row_number() OVER (PARTITION BY commune ORDER BY count(*) DESC, type_service))::INT AS rank_no,
       type_service, count(*) AS n_requests, count(*) / sum(count(*)) OVER (PARTITION BY commune) AS share
FROM process_raw_zone
WHERE commune IS NOT NULL
GROUP BY commune, type_service
QUALIFY rank_no <= 3
