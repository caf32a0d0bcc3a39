WITH votes AS (
    SELECT *, avg(disliked::INT) OVER (PARTITION BY datamodel_name) AS model_negative_rate
    FROM {{dataset}}
    WHERE (liked OR disliked) AND datamodel_name IN (SELECT datamodel_name FROM model_terms)
)
SELECT datamodel_name, word, count(*) AS n_votes, count(*) FILTER (disliked) AS n_negative,
       n_negative / n_votes AS negative_rate, model_negative_rate
FROM (SELECT *, unnest(list_distinct(words)) AS word FROM votes)
ANTI JOIN {{known_words}} USING (datamodel_name, word)
GROUP BY datamodel_name, word, model_negative_rate
HAVING n_negative >= 2 AND negative_rate > model_negative_rate + 1e-14
