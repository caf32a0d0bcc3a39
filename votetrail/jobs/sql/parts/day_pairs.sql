-- Each model and day that has a decided vote, beside all decided votes of the model and their age.
WITH votes AS MATERIALIZED (
    SELECT datamodel_name, feedback_time::DATE AS feedback_day, disliked
    FROM {{dataset}}
    WHERE (liked OR disliked) AND feedback_time IS NOT NULL
)
SELECT days.*, days.feedback_day - votes.feedback_day AS age, disliked
FROM (SELECT DISTINCT datamodel_name, feedback_day FROM votes) AS days
JOIN votes ON days.datamodel_name IS NOT DISTINCT FROM votes.datamodel_name
