SELECT ecid AS feedback_ecid,
       count(*) AS n_records,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT sentiment) AS n_sentiments,
       CASE WHEN ecid IS NULL THEN 'missing_id'
            WHEN count(DISTINCT (tenant_id, compartment_id, category, message, feedback,
                                 feedback_category, feedback_details, utterance, datamodel_name,
                                 user_id, parent_ecid, event_time)) = 1 THEN 'redelivered'
            ELSE 'changed' END AS cause
FROM {{landed_log}}
WHERE feedback IS NOT NULL
GROUP BY ecid
HAVING count(*) > 1
