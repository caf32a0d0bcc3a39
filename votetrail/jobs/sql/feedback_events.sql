SELECT doc_id, tenant_id, compartment_id, feedback, feedback_category, feedback_details, utterance,
       datamodel_name, user_id, ecid AS feedback_ecid, parent_ecid, event_time AS feedback_time
FROM {{landed_log}}
WHERE feedback IS NOT NULL
