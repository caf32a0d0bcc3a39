WITH days AS (
    SELECT datamodel_name, feedback_day,
           count(*) FILTER (age = 0) AS n_votes,
           count(*) FILTER (age = 0 AND disliked) AS n_negative,
           count(*) FILTER (age BETWEEN 1 AND 14) AS n_baseline,
           (count(*) FILTER (age BETWEEN 1 AND 14 AND disliked) + 1) / (n_baseline + 2)
               AS baseline_rate
    FROM {{day_pairs}}
    GROUP BY 1, 2
)
SELECT *,
       n_baseline >= 10 AND n_negative >= 3
       AND n_negative - n_votes * baseline_rate
           > 3 * sqrt(n_votes * baseline_rate * (1 - baseline_rate)) + 1e-12 AS is_alert
FROM days
