WITH names AS (
    SELECT DISTINCT datamodel_name, model_table || '.' || model_column AS target,
           array_to_string(regexp_extract_all(lower(name), '[\pL\p{Nd}]+'), ' ') AS phrase
    FROM (SELECT *, unnest([model_column] || coalesce(synonyms, [])) AS name FROM model_terms)
), ambiguous AS (
    SELECT datamodel_name, phrase, string_agg(target, ', ' ORDER BY target) AS "columns"
    FROM names
    WHERE phrase <> ''
    GROUP BY 1, 2
    HAVING count(*) > 1
)
SELECT ambiguous.*,
       count(feedback) AS n_feedback,
       count(*) FILTER (liked) AS n_positive,
       count(*) FILTER (disliked) AS n_negative,
       n_feedback - n_positive - n_negative AS n_unknown,
       n_positive / nullif(n_positive + n_negative, 0) AS satisfaction_rate
FROM ambiguous LEFT JOIN {{dataset}} AS votes
  ON votes.datamodel_name = ambiguous.datamodel_name
 AND contains(' ' || prompt || ' ', ' ' || phrase || ' ')
GROUP BY 1, 2, 3
