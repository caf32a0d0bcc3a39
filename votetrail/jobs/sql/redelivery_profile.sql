WITH deliveries AS (
    SELECT event_id,
           first(log_id) OVER in_order AS log_id,
           row_number() OVER in_order AS attempt,
           date_diff('microsecond', first(received_at) OVER in_order, received_at) / 1e6 AS delay
    FROM service_log
    WINDOW in_order AS (PARTITION BY event_id ORDER BY received_at)
)
SELECT log_id,
       count(DISTINCT event_id) AS n_events,
       count(*) AS n_deliveries,
       count(*) FILTER (attempt = 2) AS n_repeated,
       count(DISTINCT event_id) FILTER (delay > 300) AS n_repeated_late,
       max(delay) AS max_delay_seconds
FROM deliveries
GROUP BY 1
