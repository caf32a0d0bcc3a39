SELECT grouping(week_start, datamodel_name, feedback_reason)::INT AS rolled_up,
       week_start, datamodel_name, feedback_reason,
       count(*) AS n_feedback,
       count(*) FILTER (liked) AS n_positive,
       count(*) FILTER (disliked) AS n_negative,
       n_feedback - n_positive - n_negative AS n_unknown,
       n_positive / nullif(n_positive + n_negative, 0) AS satisfaction_rate
FROM (SELECT *, date_trunc('week', feedback_time)::DATE AS week_start FROM {{dataset}})
GROUP BY CUBE (week_start, datamodel_name, feedback_reason)
