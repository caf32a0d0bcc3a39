-- The vote dataset of the raw table, with its vote id and what reports derive from each row.
WITH log AS MATERIALIZED {{landed_log}}
SELECT *,
       feedback_category = 'positive' AS liked,
       feedback_category = 'negative' AS disliked,
       regexp_extract_all(lower(utterance), '[\pL\p{Nd}]+') AS words,
       nullif(array_to_string(words, ' '), '') AS prompt,
       list_sort(list_distinct(regexp_extract_all(lsql, '"[^"]+"\."[^"]+"\."[^"]+"')))
           AS used_columns
FROM {{chosen_with_whole_sql}}
