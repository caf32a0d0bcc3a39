SELECT lsql_hash, count(*) AS n_estimated, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM {{sql_request_lines}}
WHERE lsql_hash IS NOT NULL
GROUP BY 1
QUALIFY 200 * n_estimated >= n_total
