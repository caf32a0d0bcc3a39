WITH log AS MATERIALIZED {{distinct_log}},
starts AS (
    SELECT user_id, event_time AS session_start
    FROM (SELECT DISTINCT user_id, event_time FROM log WHERE event_time IS NOT NULL)
    QUALIFY coalesce(
        event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                     + INTERVAL 30 MINUTE,
        true)
)
SELECT log.user_id, session_start, max(event_time) AS session_end,
       count(*) AS n_records,
       count(*) FILTER (is_request) AS n_requests,
       count(feedback) AS n_votes,
       count(*) FILTER (sentiment = 'negative') AS n_negative,
       n_negative > 0 AND max(event_time) FILTER (sentiment = 'negative')
           = max(event_time) FILTER (is_request OR sentiment <> 'unknown') AS gave_up
FROM log ASOF JOIN starts ON log.user_id = starts.user_id AND event_time >= session_start
GROUP BY 1, 2
