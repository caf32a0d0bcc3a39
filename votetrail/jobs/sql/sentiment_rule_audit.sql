SELECT feedback, feedback_category AS feedback_reason, rule_number, sentiment,
       count(*) AS n_votes, count(DISTINCT user_id) AS n_users
FROM {{landed_log}}
WHERE feedback IS NOT NULL
GROUP BY ALL
