WITH log AS MATERIALIZED {{landed_log}},
requests AS (
    SELECT ecid AS owner, family, user_id, event_time AS asked_time
    FROM log
    WHERE is_request AND ecid IS NOT NULL AND event_time IS NOT NULL
),
lines AS (SELECT DISTINCT family, user_id, event_time AS sql_time FROM log WHERE is_sql),
owned AS (
    SELECT sql_time, coalesce(
        (SELECT owner FROM requests r WHERE r.family = l.family AND asked_time <= sql_time
         ORDER BY asked_time DESC, owner DESC LIMIT 1),
        (SELECT owner FROM requests r WHERE r.family = l.family ORDER BY asked_time, owner LIMIT 1),
        (SELECT owner FROM requests r
         WHERE r.user_id = l.user_id AND asked_time BETWEEN sql_time - INTERVAL 10 MINUTES AND sql_time
         ORDER BY asked_time DESC, owner DESC LIMIT 1)) AS owner
    FROM lines l
),
votes AS (
    SELECT feedback_ecid, user_id, feedback_time,
           (SELECT min(parent_ecid) FROM log
            WHERE log.feedback IS NOT NULL AND ecid IS NOT DISTINCT FROM feedback_ecid
              AND event_time IS NOT DISTINCT FROM feedback_time) AS parent_ecid
    FROM {{dataset}}
    WHERE lsql IS NULL
),
asked AS (
    SELECT *, (SELECT min(asked_time) FROM requests WHERE owner = parent_ecid) AS asked_time
    FROM votes
),
answered AS (
    SELECT *, if(asked_time IS NULL,
                 (SELECT list(sql_time) FROM lines WHERE family = left(parent_ecid, 36)),
                 (SELECT list(sql_time) FROM owned WHERE owner = parent_ecid)) AS answers
    FROM asked
)
SELECT feedback_ecid, user_id, feedback_time, parent_ecid, asked_time, list_min(answers) AS sql_time,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN feedback_time IS NULL THEN 'no_time'
            WHEN feedback_time < asked_time THEN 'wrong_clock'
            WHEN answers IS NULL THEN if(asked_time IS NULL, 'no_request', 'no_sql')
            WHEN feedback_time < sql_time OR sql_time < asked_time THEN 'wrong_clock'
            WHEN sql_time < feedback_time - INTERVAL 10 MINUTES THEN 'late_vote'
            ELSE 'unmatchable_sql' END AS cause
FROM answered
