WITH masked AS (
    SELECT *, array_to_string([
        if(regexp_matches(token, '^''|^[0-9]+$'), '?', token)
        FOR token IN regexp_extract_all(lsql, '(?s)"[^"]*"?|''(?:[^'']|'''')*''?|[\pL_0-9]+|.')
    ], '') AS text
    FROM {{dataset}}
    WHERE lsql IS NOT NULL
)
SELECT regexp_replace(rtrim(regexp_replace(text, '[ \t\r\n]+', ' ', 'g'), ' '),
                      '\?( *, *\?)+', '?', 'g') AS shape,
       count(DISTINCT lsql_hash) AS n_patterns,
       count(*) AS n_feedback,
       count(*) FILTER (liked) AS n_positive,
       count(*) FILTER (disliked) AS n_negative,
       n_feedback - n_positive - n_negative AS n_unknown,
       n_positive / nullif(n_positive + n_negative, 0) AS satisfaction_rate
FROM masked
GROUP BY 1
