WITH judged AS (
    SELECT *, if(target = 'date', value[:10], value) AS compared,
           arg_min(compared, precedence) OVER (PARTITION BY _id, target) AS winning_value,
           min(precedence) FILTER (value IS NOT NULL) OVER (PARTITION BY _id, target) AS winner
    FROM field_candidates
)
SELECT target, field_path, count(sent) AS n_present, count(value) AS n_usable,
       count(*) FILTER (precedence = winner) AS n_chosen, count(*) FILTER (compared != winning_value) AS n_overruled
FROM judged
GROUP BY ALL
