WITH log AS MATERIALIZED {{distinct_log}},
lines AS (FROM log WHERE is_sql),
matches AS (
    SELECT user_id, tenant_id,
           (SELECT line.tenant_id FROM lines AS line
            WHERE line.user_id = vote.user_id
              AND date_diff('millisecond', line.event_time, vote.event_time) BETWEEN 0 AND 600000
            ORDER BY line.event_time DESC, line.message DESC, line.tenant_id DESC
            LIMIT 1
           ) AS sql_tenant_id
    FROM log AS vote
    WHERE feedback IS NOT NULL
), shared AS (
    SELECT user_id, count(DISTINCT tenant_id) AS n_tenants
    FROM log
    WHERE user_id IS NOT NULL
    GROUP BY 1
    HAVING n_tenants > 1
)
SELECT shared.user_id, n_tenants,
       count(matches.user_id) AS n_votes,
       count(*) FILTER (tenant_id <> sql_tenant_id) AS n_crossed
FROM shared LEFT JOIN matches ON matches.user_id = shared.user_id
GROUP BY 1, 2
