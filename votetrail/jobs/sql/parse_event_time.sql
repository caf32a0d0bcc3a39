SELECT doc_id, time_text, event_time FROM {{landed_log}}
