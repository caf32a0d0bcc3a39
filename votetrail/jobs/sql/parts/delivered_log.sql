-- The interpreted records of the service log, one per delivery.
WITH fields AS (
    SELECT event_id, log_id, received_at, time_text, unnest(cloud),
           unnest(payload, recursive := true)
    FROM service_log
), flat AS (
    SELECT event_id, log_id, received_at,
           nullif(COLUMNS(* EXCLUDE (event_id, log_id, received_at)), '')
    FROM fields
)
FROM {{interpreted}}
