SELECT datamodel_name, prompt,
       count(*) AS n_feedback,
       count(*) FILTER (disliked) AS n_negative,
       count(DISTINCT user_id) FILTER (disliked) AS n_users,
       max(feedback_time) FILTER (disliked) AS last_negative
FROM {{dataset}}
WHERE prompt IS NOT NULL
GROUP BY 1, 2
HAVING n_negative > 0
