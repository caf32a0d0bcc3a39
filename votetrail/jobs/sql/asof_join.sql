SELECT DISTINCT ON (pairs.doc_id)
       pairs.doc_id, pairs.user_id, feedback_time, sql_time, message AS sql_message
FROM {{interval_join}} AS pairs LEFT JOIN {{landed_log}} AS line ON line.doc_id = sql_doc_id
ORDER BY sql_time DESC, message DESC
