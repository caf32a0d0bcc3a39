SELECT date_trunc('hour', event_time) AS window_start, datamodel_name,
       count(*) AS n_feedback,
       count(*) FILTER (sentiment = 'positive') AS n_positive,
       count(*) FILTER (sentiment = 'negative') AS n_negative,
       count(*) FILTER (sentiment = 'unknown') AS n_unknown,
       n_positive / nullif(n_positive + n_negative, 0) AS satisfaction_rate
FROM {{first_deliveries}}
WHERE feedback IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
