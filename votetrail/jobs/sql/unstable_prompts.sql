WITH patterns AS (
    SELECT datamodel_name, prompt, lsql_hash,
           count(*) AS n, sum(liked::INT - disliked::INT) AS score
    FROM {{dataset}}
    WHERE prompt IS NOT NULL AND lsql_hash IS NOT NULL
    GROUP BY ALL
)
SELECT datamodel_name, prompt, sum(n)::BIGINT AS n_feedback, count(*) AS n_patterns,
       first(lsql_hash ORDER BY score DESC, lsql_hash) AS best_hash,
       last(lsql_hash ORDER BY score DESC, lsql_hash) AS worst_hash,
       max(n) / sum(n) AS top_share
FROM patterns
GROUP BY 1, 2
HAVING n_patterns > 1
