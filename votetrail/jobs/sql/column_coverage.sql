WITH mentions AS (
    SELECT DISTINCT doc_id, event_time,
           unnest(regexp_extract_all(message, '"[^"]+"\."[^"]+"\."[^"]+"')) AS name
    FROM {{landed_log}}
    WHERE is_sql
), uses AS (
    SELECT split_part(name, '"', 2) AS datamodel_name,
           split_part(name, '"', 4) AS model_table,
           split_part(name, '"', 6) AS model_column,
           count(*) AS n, max(event_time) AS last_used
    FROM mentions
    GROUP BY name
), listed AS (
    SELECT *, [regexp_extract_all(lower(synonym), '[\pL\p{Nd}]+') FOR synonym IN synonyms] AS said,
           true AS found
    FROM model_terms
)
SELECT datamodel_name, model_table, model_column,
       found IS NOT NULL AS is_listed,
       coalesce(list_unique([words FOR words IN said IF len(words) > 0]), 0)::INT AS n_synonyms,
       coalesce(n, 0) AS n_runs,
       last_used
FROM listed FULL JOIN uses USING (datamodel_name, model_table, model_column)
