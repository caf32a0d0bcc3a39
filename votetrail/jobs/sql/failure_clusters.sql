WITH RECURSIVE failures AS MATERIALIZED (
    SELECT datamodel_name, prompt, lsql_hash, count(*) AS n
    FROM {{dataset}}
    WHERE disliked AND datamodel_name IS NOT NULL AND prompt IS NOT NULL AND lsql_hash IS NOT NULL
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT DISTINCT one.lsql_hash AS source, other.lsql_hash AS target
    FROM failures AS one JOIN failures AS other USING (datamodel_name, prompt)
), reached AS (
    SELECT lsql_hash, lsql_hash AS start FROM failures
    UNION
    SELECT target, start FROM reached JOIN links ON source = lsql_hash WHERE start < target
), members AS (
    SELECT lsql_hash, min(start) AS cluster_id FROM reached GROUP BY 1
)
SELECT lsql_hash, cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS n_patterns,
       (sum(sum(n)) OVER (PARTITION BY cluster_id))::BIGINT AS n_negative
FROM members JOIN failures USING (lsql_hash)
GROUP BY 1, 2
