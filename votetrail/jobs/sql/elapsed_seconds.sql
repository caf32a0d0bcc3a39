WITH log AS MATERIALIZED {{landed_log}}
SELECT vote.doc_id, min(member.event_time) AS request_time, vote.event_time AS feedback_time,
       date_diff('millisecond', request_time, feedback_time) / 1000 AS elapsed_time
FROM log AS vote LEFT JOIN log AS member ON member.family = vote.parent_family
WHERE vote.feedback IS NOT NULL
GROUP BY vote.doc_id, vote.event_time
