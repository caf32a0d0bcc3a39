WITH log AS MATERIALIZED {{landed_log}}
SELECT * EXCLUDE (feedback_ecid) FROM {{chosen_votes}}
