SELECT CASE grouping(tenant_id, compartment_id)
           WHEN 0 THEN 'compartment' WHEN 1 THEN 'tenant' ELSE 'all' END AS grain,
       tenant_id, compartment_id,
       count(*) FILTER (is_request) AS n_requests,
       count(feedback) AS n_votes,
       count(*) FILTER (sentiment = 'negative') AS n_negative,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (feedback IS NOT NULL) AS n_voters
FROM {{distinct_log}}
GROUP BY ROLLUP (tenant_id, compartment_id)
