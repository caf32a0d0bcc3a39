-- Each thumbs-down of the raw table with its request and the record that follows that request.
WITH log AS MATERIALIZED {{landed_log}},
complaints AS (
    SELECT feedback_ecid, datamodel_name, utterance, feedback_time, lsql AS own_lsql,
           (SELECT min(parent_ecid) FROM log
            WHERE sentiment = 'negative' AND ecid IS NOT DISTINCT FROM feedback_ecid
              AND event_time IS NOT DISTINCT FROM feedback_time) AS parent
    FROM {{dataset}}
    WHERE disliked
),
asked AS (
    SELECT *, (SELECT min(event_time) FROM log WHERE ecid = parent) AS asked_time FROM complaints
)
SELECT DISTINCT ON (feedback_ecid)
       feedback_ecid, asked.datamodel_name, asked.utterance, feedback_time, parent AS parent_ecid,
       asked_time, ecid AS next_ecid, lsql AS traced_lsql, lsql = own_lsql AS agrees
FROM asked LEFT JOIN log ON family = left(parent, 36) AND ecid != parent AND event_time >= asked_time
ORDER BY feedback_ecid, event_time, ecid, message
