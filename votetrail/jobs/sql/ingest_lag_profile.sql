WITH days AS (
    SELECT log_id, loaded_at::DATE AS load_day,
           list_sort(list(date_diff('microsecond', event_time, loaded_at) / 1000000)) AS lags
    FROM {{landed_log}}
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT log_id, load_day, len(lags) AS n_records,
       lags[ceil(len(lags) * 0.5)::BIGINT] AS median_lag,
       lags[ceil(len(lags) * 0.95)::BIGINT] AS p95_lag,
       lags[-1] AS max_lag,
       len([lag FOR lag IN lags IF lag <= 300]) / len(lags) AS on_time_share
FROM days
