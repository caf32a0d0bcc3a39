SELECT * EXCLUDE (event_time) FROM {{stream_log_details}}
