SELECT datamodel_name, upper(feedback_reason) AS reason,
       count(*) AS n_negative,
       count(DISTINCT user_id) AS n_users,
       count(*) / sum(count(*)) OVER (PARTITION BY datamodel_name) AS share,
       rank() OVER (PARTITION BY datamodel_name ORDER BY count(*) DESC)::INT AS reason_rank
FROM {{dataset}}
WHERE disliked
GROUP BY 1, 2
