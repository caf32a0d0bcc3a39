SELECT 'sentiment_trend' AS chart, strftime(period_start, '%Y-%m-%d') AS label,
       n_feedback, n_negative, satisfaction_rate
FROM {{sentiment_trend}}
UNION ALL
SELECT 'top_negative_patterns', lsql_hash, NULL, n_negative, NULL
FROM {{top_negative_patterns}}
UNION ALL
SELECT 'feedback_by_datamodel', datamodel_name, n_feedback, n_negative, satisfaction_rate
FROM {{feedback_by_datamodel}}
UNION ALL
SELECT 'elapsed_vs_satisfaction', elapsed_band, n_feedback, n_negative, satisfaction_rate
FROM {{elapsed_vs_satisfaction}}
