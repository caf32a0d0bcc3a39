WITH aged AS (
    SELECT log_id, event_time,
           if(retention_days BETWEEN 1 AND 180, retention_days, 30) AS days_kept,
           coalesce(event_time < max(received_at) OVER () - to_days(days_kept), false) AS expired
    FROM {{delivered_log}} LEFT JOIN log_sources USING (log_id)
)
SELECT log_id, days_kept AS retention_days,
       count(*) FILTER (NOT expired) AS n_kept,
       count(*) FILTER (expired) AS n_expired,
       min(event_time) FILTER (NOT expired) AS oldest_kept
FROM aged
GROUP BY 1, 2
