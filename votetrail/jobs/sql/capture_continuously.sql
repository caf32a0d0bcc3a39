WITH log AS MATERIALIZED (FROM {{delivered_log}} SEMI JOIN {{forwarded}} USING (log_id)),
pairs AS MATERIALIZED {{vote_pairs}},
chosen AS MATERIALIZED {{chosen_votes}}
SELECT user_id, count(*) AS n_records,
       (SELECT count(*) FROM pairs WHERE pairs.user_id IS NOT DISTINCT FROM log.user_id) AS n_analysis,
       (SELECT count(*) FROM chosen WHERE chosen.user_id IS NOT DISTINCT FROM log.user_id) AS n_feedback,
       max(event_time) AS last_event_time
FROM log
GROUP BY user_id
