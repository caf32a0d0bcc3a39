-- The records of "flat" with their time, id families, kind, sentiment and SQL worked out.
SELECT *,
       CASE WHEN regexp_full_match(
                time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?Z')
                AND time_text NOT LIKE '0000%'
            THEN try_cast(rtrim(time_text, 'Z') AS TIMESTAMP) END AS event_time,
       left(ecid, 36) AS family,
       left(parent_ecid, 36) AS parent_family,
       utterance IS NOT NULL AND feedback IS NULL AS is_request,
       coalesce(contains(message, 'SQL Request') AND contains(message, 'SELECT'), false) AS is_sql,
       coalesce(list_position([
           regexp_matches(lower(feedback), '^positive$|up'),
           regexp_matches(lower(feedback), '^negative$|down'),
           contains(lower(feedback_category), 'positive'),
           contains(lower(feedback_category), 'negative')
       ], true), 5) AS rule_number,
       if(feedback IS NOT NULL,
          ['positive', 'negative', 'positive', 'negative', 'unknown'][rule_number],
          NULL) AS sentiment,
       if(is_sql, regexp_extract(message, '(?s)SELECT.*'), NULL) AS whole_lsql,
       left(whole_lsql, 3000) AS lsql,
       if(is_sql, nullif(regexp_extract(
           message, '(?i:logical request hash:)[\s\v\x{85}\pZ]*([\pL\p{Nd}_]+)', 1), ''),
          NULL) AS lsql_hash
FROM flat
