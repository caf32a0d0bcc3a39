WITH log AS MATERIALIZED {{landed_log}},
asked AS (
    SELECT DISTINCT ON (family) family, datamodel_name
    FROM log
    WHERE is_request AND family IS NOT NULL
    ORDER BY family, event_time, datamodel_name
)
SELECT datamodel_name,
       count(*) AS n_asked,
       count(*) FILTER (family IN (SELECT family FROM log WHERE is_sql)) AS n_with_sql,
       count(*) FILTER (family IN (SELECT parent_family FROM log WHERE feedback IS NOT NULL))
           AS n_voted,
       count(*) FILTER (family IN (SELECT parent_family FROM log WHERE sentiment = 'negative'))
           AS n_disliked
FROM asked
GROUP BY 1
