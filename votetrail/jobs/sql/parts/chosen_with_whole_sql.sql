-- The vote dataset of "log" by brute force: form all pairs, then keep one per vote id.
WITH lines AS (
    SELECT user_id AS sql_user, event_time AS sql_time, message, lsql, lsql_hash, whole_lsql
    FROM log
    WHERE is_sql
)
SELECT DISTINCT ON (feedback_ecid)
       feedback_ecid, user_id, utterance, feedback, feedback_category, feedback_reason,
       feedback_details, datamodel_name, elapsed_time, request_time, feedback_time, lsql, lsql_hash,
       whole_lsql
FROM {{vote_pairs}} LEFT JOIN lines
  ON sql_user = user_id AND date_diff('millisecond', sql_time, feedback_time) BETWEEN 0 AND 600000
ORDER BY feedback_ecid, sql_time DESC, message DESC, feedback_time DESC, request_time, user_id,
         utterance, feedback, feedback_category, feedback_reason, feedback_details, datamodel_name
