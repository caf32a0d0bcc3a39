-- The interpreted records of the raw table, those that agree in all thirteen columns once.
SELECT DISTINCT * EXCLUDE (doc_id, log_id, source_file, loaded_at, json_document, time_text)
FROM {{landed_log}}
