WITH spans AS (
    SELECT release_id, releases.datamodel_name, liked::INT AS liked,
           feedback_time < published_at AS is_before
    FROM model_releases AS releases
    LEFT JOIN (FROM {{dataset}} WHERE liked OR disliked) AS votes
      ON votes.datamodel_name = releases.datamodel_name
     AND feedback_time >= published_at - INTERVAL 7 DAY
     AND feedback_time < published_at + INTERVAL 7 DAY
), tested AS (
    SELECT release_id, datamodel_name,
           count(*) FILTER (is_before) AS n_before,
           count(*) FILTER (NOT is_before) AS n_after,
           avg(liked) FILTER (is_before) AS rate_before,
           avg(liked) FILTER (NOT is_before) AS rate_after,
           (rate_after - rate_before)
               / nullif(sqrt(avg(liked) * (1 - avg(liked))
                             * (1 / nullif(n_before, 0) + 1 / nullif(n_after, 0))), 0) AS z
    FROM spans
    GROUP BY 1, 2
)
SELECT * EXCLUDE (z),
       CASE WHEN z > 1.96 THEN 'better' WHEN z < -1.96 THEN 'worse' ELSE 'unclear' END AS verdict
FROM tested
