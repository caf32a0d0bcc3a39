SELECT count(*) AS n_documents,
       (SELECT count(*) FROM raw_logs) - count(*) AS n_rejected,
       count(DISTINCT json_document) AS n_distinct_documents
FROM {{landed_log}}
