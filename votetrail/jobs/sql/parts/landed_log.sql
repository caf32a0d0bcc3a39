-- The interpreted records of the raw table.
WITH landed AS (FROM raw_logs), flat AS {{flattened}}
FROM {{interpreted}}
