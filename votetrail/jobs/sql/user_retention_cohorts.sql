WITH voters AS (
    SELECT DISTINCT ON (user_id)
           user_id, date_trunc('week', feedback_time)::DATE AS cohort_week,
           feedback_category AS first_sentiment
    FROM {{dataset}}
    WHERE user_id IS NOT NULL AND feedback_time IS NOT NULL
    ORDER BY user_id, feedback_time, feedback_category
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, first_sentiment) AS cohort_size FROM voters
)
SELECT cohort_week, first_sentiment, ((event_time::DATE - cohort_week) // 7)::INT AS weeks_later,
       cohort_size, count(DISTINCT user_id) AS n_active, n_active / cohort_size AS retention_rate
FROM cohorts JOIN {{landed_log}} USING (user_id)
WHERE event_time >= cohort_week
GROUP BY 1, 2, 3, 4
