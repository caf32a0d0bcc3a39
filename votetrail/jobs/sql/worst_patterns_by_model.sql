WITH last_words AS (
    SELECT DISTINCT ON (datamodel_name, lsql_hash, user_id) *
    FROM {{dataset}}
    WHERE (liked OR disliked) AND lsql_hash IS NOT NULL
    ORDER BY feedback_time DESC, disliked DESC
), scored AS (
    SELECT datamodel_name, lsql_hash, count(*) AS n, count(*) FILTER (disliked) AS k,
           (k + 1.96 ** 2 / 2 - 1.96 * sqrt(k * (n - k) / n + 1.96 ** 2 / 4)) / (n + 1.96 ** 2)
               AS lower_bound
    FROM last_words
    GROUP BY 1, 2
    HAVING k > 0
)
SELECT datamodel_name, lsql_hash,
       row_number() OVER (PARTITION BY datamodel_name ORDER BY lower_bound DESC, lsql_hash)::INT
           AS pattern_rank,
       n AS n_users, k AS n_negative, lower_bound
FROM scored
QUALIFY pattern_rank <= 5
