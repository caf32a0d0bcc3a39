SELECT doc_id, lsql, regexp_extract(message, '(?s)SELECT.*') <> lsql AS is_cut
FROM {{landed_log}}
WHERE is_sql
