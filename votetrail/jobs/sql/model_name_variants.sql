SELECT datamodel_name,
       (SELECT min(listed.datamodel_name) FROM model_terms AS listed
        WHERE regexp_extract_all(lower(listed.datamodel_name), '[\pL\p{Nd}]+')
            = regexp_extract_all(lower(votes.datamodel_name), '[\pL\p{Nd}]+')) AS listed_name,
       count(*) AS n_feedback,
       count(*) FILTER (liked) AS n_positive,
       count(*) FILTER (disliked) AS n_negative,
       n_feedback - n_positive - n_negative AS n_unknown,
       n_positive / nullif(n_positive + n_negative, 0) AS satisfaction_rate
FROM {{dataset}} AS votes ANTI JOIN model_terms USING (datamodel_name)
GROUP BY 1
