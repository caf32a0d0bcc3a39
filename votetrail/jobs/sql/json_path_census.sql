WITH RECURSIVE nodes AS (
    SELECT doc_id, loaded_at, '$' AS json_path, json_document::JSON AS node FROM {{landed_log}}
    UNION ALL
    SELECT doc_id, loaded_at,
           json_path || unnest(if(json_type(node) = 'OBJECT',
                                  ['.' || key FOR key IN json_keys(node)],
                                  ['[]' FOR element IN json_extract(node, '$[*]')])),
           unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes
)
SELECT json_path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE replace(lower(json_type(node)), 'varchar', 'string') END AS json_type,
       count(DISTINCT doc_id) AS n_documents,
       min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded
FROM nodes
WHERE json_path <> '$'
GROUP BY 1, 2
