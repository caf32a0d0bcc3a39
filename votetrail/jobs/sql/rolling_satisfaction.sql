SELECT datamodel_name, feedback_day,
       count(*) FILTER (age BETWEEN 0 AND 6) AS n_votes_7d,
       avg(1 - disliked::INT) FILTER (age BETWEEN 0 AND 6) AS rate_7d,
       count(*) FILTER (age BETWEEN 7 AND 13) AS n_votes_prior,
       avg(1 - disliked::INT) FILTER (age BETWEEN 7 AND 13) AS rate_prior
FROM {{day_pairs}}
GROUP BY 1, 2
