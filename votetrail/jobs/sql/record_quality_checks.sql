WITH checks AS (
    SELECT raw_logs.log_id, unnest([
        {name: 'malformed', applies: true, fails: log.doc_id IS NULL},
        {name: 'no_time', applies: log.doc_id IS NOT NULL, fails: event_time IS NULL},
        {name: 'vote_no_id', applies: feedback IS NOT NULL, fails: ecid IS NULL},
        {name: 'vote_no_user', applies: feedback IS NOT NULL, fails: user_id IS NULL},
        {name: 'vote_no_parent', applies: feedback IS NOT NULL, fails: parent_ecid IS NULL},
        {name: 'negative_no_reason', applies: sentiment = 'negative',
         fails: feedback_category IS NULL},
        {name: 'sql_no_user', applies: is_sql, fails: user_id IS NULL},
        {name: 'sql_no_hash', applies: is_sql, fails: lsql_hash IS NULL},
        {name: 'sql_cut', applies: is_sql, fails: regexp_extract(message, '(?s)SELECT.*') <> lsql}
    ], recursive := true)
    FROM raw_logs LEFT JOIN {{landed_log}} AS log ON log.doc_id = raw_logs.doc_id
)
SELECT log_id, name AS check_name,
       count(*) FILTER (applies) AS n_checked, count(*) FILTER (applies AND fails) AS n_failed
FROM checks
GROUP BY 1, 2
