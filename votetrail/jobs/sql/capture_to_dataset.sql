WITH log AS MATERIALIZED (FROM {{delivered_log}} SEMI JOIN {{forwarded}} USING (log_id))
SELECT * EXCLUDE (feedback_ecid) FROM {{chosen_votes}}
