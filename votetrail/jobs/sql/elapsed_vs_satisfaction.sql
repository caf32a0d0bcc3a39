SELECT CASE WHEN elapsed_time >= 600 THEN '600+'
            WHEN elapsed_time >= 300 THEN '300-600'
            WHEN elapsed_time >= 60 THEN '60-300'
            WHEN elapsed_time >= 30 THEN '30-60'
            WHEN elapsed_time >= 10 THEN '10-30'
            WHEN elapsed_time >= 0 THEN '0-10'
            WHEN elapsed_time < 0 THEN 'negative'
            ELSE 'unknown' END AS elapsed_band,
       count(*) AS n_feedback,
       count(*) FILTER (liked) AS n_positive,
       count(*) FILTER (disliked) AS n_negative,
       n_feedback - n_positive - n_negative AS n_unknown,
       n_positive / nullif(n_positive + n_negative, 0) AS satisfaction_rate
FROM {{dataset}}
GROUP BY 1
