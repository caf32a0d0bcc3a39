SELECT doc_id, feedback, sentiment AS feedback_category, log.feedback_category AS feedback_reason
FROM {{landed_log}} AS log
WHERE feedback IS NOT NULL
