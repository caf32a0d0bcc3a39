WITH log AS MATERIALIZED {{landed_log}}
SELECT DISTINCT ON (request.doc_id)
       request.ecid AS request_ecid, request.user_id, request.datamodel_name, request.utterance,
       request.event_time AS request_time, line.event_time AS sql_time, line.lsql, line.lsql_hash
FROM (FROM log WHERE is_request) AS request
LEFT JOIN (FROM log WHERE is_sql) AS line
  ON line.family = request.family AND line.event_time >= request.event_time
ORDER BY request.doc_id, line.event_time, line.lsql, line.lsql_hash
