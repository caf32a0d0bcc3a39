WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY json_document ORDER BY loaded_at, doc_id) = 1 AS kept
    FROM {{landed_log}}
)
SELECT event_time::DATE AS event_date,
       count(*) FILTER (kept) AS n_records,
       count(*) FILTER (NOT kept) AS n_dropped,
       count(feedback) FILTER (kept) AS n_votes,
       min(doc_id) FILTER (kept) AS min_doc_id
FROM copies
GROUP BY 1
