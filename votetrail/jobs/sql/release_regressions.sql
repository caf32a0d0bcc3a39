WITH assigned AS (
    SELECT DISTINCT ON (feedback_ecid) *
    FROM {{dataset}} JOIN model_releases USING (datamodel_name)
    WHERE (liked OR disliked) AND prompt IS NOT NULL AND published_at <= feedback_time
    ORDER BY published_at DESC, release_id DESC
), counted AS (
    SELECT release_id, prompt, datamodel_name, published_at,
           count(*) FILTER (liked) AS n_positive, count(*) FILTER (disliked) AS n_negative,
           (n_negative >= n_positive)::INT AS fails
    FROM assigned
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (published_at, fails),
       lag(release_id) OVER history AS previous_release_id,
       CASE fails - lag(fails) OVER history
           WHEN 1 THEN 'regressed' WHEN -1 THEN 'fixed' WHEN 0 THEN 'same' ELSE 'first'
       END AS change_kind
FROM counted
WINDOW history AS (PARTITION BY datamodel_name, prompt ORDER BY published_at, release_id)
