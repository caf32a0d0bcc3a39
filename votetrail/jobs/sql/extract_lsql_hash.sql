SELECT doc_id, lsql_hash FROM {{landed_log}} WHERE is_sql
