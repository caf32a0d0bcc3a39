-- The words of each data model's vocabulary.
SELECT DISTINCT datamodel_name, unnest(regexp_extract_all(lower(name), '[\pL\p{Nd}]+')) AS word
FROM (
    SELECT datamodel_name, unnest([model_table, model_column] || coalesce(synonyms, [])) AS name
    FROM model_terms
)
