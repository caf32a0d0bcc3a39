WITH log AS MATERIALIZED {{landed_log}},
gaps AS (
    SELECT min(date_diff('millisecond', line.event_time, vote.event_time)) AS millis, 1 AS one
    FROM (FROM log WHERE feedback IS NOT NULL) AS vote
    LEFT JOIN (FROM log WHERE is_sql) AS line
      ON line.user_id = vote.user_id AND line.event_time <= vote.event_time
    GROUP BY vote.ecid
)
SELECT lookback_minutes,
       count(one) AS n_feedback,
       count(*) FILTER (millis <= lookback_minutes * 60000) AS n_with_lsql,
       n_with_lsql / nullif(n_feedback, 0) AS coverage
FROM (SELECT unnest([1, 2, 5, 10, 30, 60]) AS lookback_minutes) LEFT JOIN gaps ON true
GROUP BY 1
