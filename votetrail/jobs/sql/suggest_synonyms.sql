WITH votes AS MATERIALIZED (
    SELECT row_number() OVER () AS vote, *
    FROM {{dataset}}
    WHERE liked AND lsql IS NOT NULL AND datamodel_name IN (SELECT datamodel_name FROM model_terms)
), typed AS (
    SELECT *, count(*) OVER (PARTITION BY datamodel_name, word) AS n_word
    FROM (SELECT vote, datamodel_name, unnest(list_distinct(words)) AS word FROM votes)
    ANTI JOIN {{known_words}} USING (datamodel_name, word)
), used AS (
    SELECT vote, split_part(name, '"', 4) AS model_table, split_part(name, '"', 6) AS model_column,
           count(*) OVER (PARTITION BY name) AS n_column
    FROM (SELECT vote, datamodel_name, unnest(used_columns) AS name FROM votes)
    WHERE split_part(name, '"', 2) = datamodel_name
), pairs AS (
    SELECT datamodel_name, word, model_table, model_column, count(*) AS n_together,
           n_together / (n_word + n_column - n_together) AS score
    FROM typed JOIN used USING (vote)
    GROUP BY datamodel_name, word, model_table, model_column, n_word, n_column
    HAVING n_together >= 2 AND 2 * n_together >= n_word
)
SELECT DISTINCT ON (datamodel_name, word) *
FROM pairs
ORDER BY score DESC, model_table, model_column
