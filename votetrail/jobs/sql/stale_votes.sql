WITH last_words AS (
    SELECT DISTINCT ON (ecid, user_id)
           ecid AS feedback_ecid, user_id, sentiment AS latest_category, event_time AS latest_time
    FROM {{landed_log}}
    WHERE feedback IS NOT NULL
    ORDER BY event_time DESC, sentiment DESC
)
SELECT feedback_ecid, user_id, datamodel_name, feedback_category, feedback_time,
       latest_category, latest_time
FROM {{dataset}} JOIN last_words USING (feedback_ecid, user_id)
WHERE latest_time > feedback_time AND latest_category <> feedback_category
