-- Each vote of "log" beside every record in its parent's id family.
WITH votes AS (
    SELECT user_id, utterance, datamodel_name, feedback, sentiment AS feedback_category,
           log.feedback_category AS feedback_reason, feedback_details, event_time AS feedback_time,
           ecid AS feedback_ecid, parent_ecid, parent_family AS family
    FROM log
    WHERE sentiment IS NOT NULL
), members AS (
    SELECT family, event_time AS request_time, ecid AS request_ecid FROM log
)
SELECT * EXCLUDE (family),
       date_diff('millisecond', request_time, feedback_time) / 1000 AS elapsed_time
FROM votes LEFT JOIN members USING (family)
