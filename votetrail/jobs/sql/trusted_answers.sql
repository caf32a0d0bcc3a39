SELECT datamodel_name, prompt, lsql_hash,
       count(*) AS n_positive,
       count(DISTINCT user_id) AS n_users,
       max(feedback_time) AS last_liked,
       min(whole_lsql) AS lsql
FROM {{dataset}}
WHERE (liked OR disliked) AND prompt IS NOT NULL AND lsql_hash IS NOT NULL
GROUP BY 1, 2, 3
HAVING bool_and(liked) AND n_users >= 2
QUALIFY row_number() OVER (PARTITION BY datamodel_name, prompt ORDER BY n_users DESC, lsql_hash) = 1
