SELECT 'log_details' AS dataset, count(*) AS n_rows FROM {{log_details}}
UNION ALL
SELECT 'feedback_analysis', count(*) FROM {{feedback_analysis}}
UNION ALL
SELECT 'feedback_with_lsql', count(*) FROM {{feedback_with_lsql}}
