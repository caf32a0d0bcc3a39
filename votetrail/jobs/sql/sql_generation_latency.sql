WITH log AS MATERIALIZED {{landed_log}},
asked AS (
    SELECT DISTINCT ON (family) family, datamodel_name, event_time
    FROM log
    WHERE is_request
    ORDER BY family, event_time, datamodel_name
), answered AS (
    SELECT asked.datamodel_name,
           min(date_diff('millisecond', asked.event_time, line.event_time)) / 1000 AS latency
    FROM asked JOIN log AS line ON line.family = asked.family
    WHERE line.is_sql AND line.event_time >= asked.event_time
    GROUP BY asked.family, asked.datamodel_name
)
SELECT datamodel_name, count(*) AS n_answers, avg(latency) AS mean_seconds,
       list_sort(list(latency))[ceil(count(*) * 0.5)::BIGINT] AS median_seconds,
       list_sort(list(latency))[ceil(count(*) * 0.95)::BIGINT] AS p95_seconds
FROM answered
GROUP BY 1
