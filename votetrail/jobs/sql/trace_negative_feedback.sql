WITH log AS MATERIALIZED {{landed_log}},
complaints AS (
    SELECT DISTINCT ecid AS feedback_ecid, parent_family AS family_id
    FROM log
    WHERE sentiment = 'negative'
)
SELECT feedback_ecid, family_id, (row_number() OVER steps)::INT AS step, ecid, event_time, message,
       lead(message) OVER steps AS next_message
FROM complaints JOIN log ON family = family_id
WINDOW steps AS (PARTITION BY feedback_ecid, family_id ORDER BY event_time, ecid, message)
