WITH log AS MATERIALIZED {{landed_log}}
SELECT feedback_ecid, user_id, feedback,
       (SELECT max(event_time) FROM log
        WHERE is_sql AND log.user_id = vote.user_id
          AND date_diff('millisecond', event_time, feedback_time) BETWEEN 0 AND 600000) AS sql_time,
       feedback_time, request_time
FROM {{chosen_votes}} AS vote
