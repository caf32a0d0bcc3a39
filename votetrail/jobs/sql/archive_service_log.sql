SELECT folder, event_id, time_text, cloud.tenant_id, payload.ecid, payload.details.user_id,
       payload.details.feedback, payload.message
FROM service_log JOIN {{forwarded}} USING (log_id)
