WITH votes AS MATERIALIZED {{dataset}},
patterns AS (
    SELECT lsql_hash, count(*) AS n_negative, min(feedback_time) AS first_negative
    FROM votes
    WHERE disliked
    GROUP BY 1
)
SELECT lsql_hash, n_negative, first_negative,
       count(*) AS n_runs,
       count(*) FILTER (event_time > first_negative) AS n_runs_after,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (voted IS NULL) AS n_silent_users
FROM patterns
JOIN (SELECT DISTINCT * FROM {{sql_request_lines}}) USING (lsql_hash)
LEFT JOIN (SELECT DISTINCT lsql_hash, user_id, true AS voted FROM votes) USING (lsql_hash, user_id)
GROUP BY 1, 2, 3
