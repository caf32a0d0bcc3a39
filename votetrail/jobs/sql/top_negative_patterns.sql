SELECT lsql_hash, count(*) AS n_negative, min(lsql) AS sample_lsql
FROM {{dataset}}
WHERE disliked AND lsql_hash IS NOT NULL
GROUP BY 1
ORDER BY n_negative DESC, lsql_hash
LIMIT 10
