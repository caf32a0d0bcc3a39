SELECT event_id, log_id, received_at, event_time, ecid, user_id, feedback FROM {{first_deliveries}}
