SELECT split_part(name, '"', 2) AS model_name,
       split_part(name, '"', 4) AS model_table,
       split_part(name, '"', 6) AS model_column,
       count(*) AS n_feedback,
       count(*) FILTER (liked) AS n_positive,
       count(*) FILTER (disliked) AS n_negative,
       n_feedback - n_positive - n_negative AS n_unknown,
       n_positive / nullif(n_positive + n_negative, 0) AS satisfaction_rate
FROM (SELECT *, unnest(used_columns) AS name FROM {{dataset}})
GROUP BY 1, 2, 3
