SELECT user_id, ecid, event_time, lsql, lsql_hash FROM {{landed_log}} WHERE is_sql
