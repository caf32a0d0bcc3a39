SELECT tenant_id, compartment_id, category, message, feedback, feedback_category, feedback_details,
       utterance, datamodel_name, user_id, ecid, parent_ecid, event_time
FROM {{delivered_log}} SEMI JOIN {{forwarded}} USING (log_id)
