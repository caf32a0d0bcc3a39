WITH log AS MATERIALIZED {{distinct_log}},
lines AS (FROM log WHERE is_sql),
matches AS (
    SELECT tenant_id,
           (SELECT arg_max(line.message, (line.event_time, line.message)) FROM lines AS line
            WHERE line.user_id = vote.user_id
              AND date_diff('millisecond', line.event_time, vote.event_time) BETWEEN 0 AND 600000
           ) AS by_time,
           (SELECT arg_max(line.message, (line.event_time, line.message)) FROM lines AS line
            WHERE line.family = vote.parent_family AND line.event_time <= vote.event_time
           ) AS by_id
    FROM log AS vote
    WHERE feedback IS NOT NULL
)
SELECT tenant_id,
       CASE WHEN by_time = by_id THEN 'agree'
            WHEN by_time <> by_id THEN 'differ'
            WHEN by_time IS NOT NULL THEN 'time_only'
            WHEN by_id IS NOT NULL THEN 'id_only'
            ELSE 'neither' END AS outcome,
       count(*) AS n_votes,
       count(*) / sum(count(*)) OVER (PARTITION BY tenant_id) AS share
FROM matches
GROUP BY 1, 2
