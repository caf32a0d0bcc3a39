WITH landed_ids AS (
    SELECT json_document ->> '$.id' AS id
    FROM {{landed_log}}
    WHERE json_type(json_document, '$.id') = 'VARCHAR'
)
SELECT log_id, received_at::DATE AS received_day,
       count(*) AS n_due,
       count(*) FILTER (id IS NULL) AS n_missing,
       n_missing / n_due AS loss_rate
FROM {{first_deliveries}}
JOIN {{forwarded}} USING (log_id)
LEFT JOIN (SELECT DISTINCT id FROM landed_ids) ON id = event_id
WHERE received_at <= {{load_cursor}} - INTERVAL 5 MINUTE
GROUP BY 1, 2
