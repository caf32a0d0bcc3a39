WITH log AS {{landed_log}}
SELECT vote.ecid AS feedback_ecid, vote.user_id, vote.event_time AS feedback_time,
       line.ecid AS sql_ecid, line.event_time AS sql_time, line.lsql_hash
FROM (FROM log WHERE feedback IS NOT NULL) AS vote
LEFT JOIN (FROM log WHERE is_sql) AS line
  ON line.user_id = vote.user_id
 AND date_diff('millisecond', line.event_time, vote.event_time) BETWEEN 0 AND 600000
