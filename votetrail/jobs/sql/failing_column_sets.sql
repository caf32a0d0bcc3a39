WITH RECURSIVE votes AS MATERIALIZED (
    FROM {{dataset}} WHERE (liked OR disliked) AND lsql IS NOT NULL
), subsets AS (
    SELECT disliked, used_columns, []::VARCHAR[] AS chosen FROM votes
    UNION ALL
    SELECT disliked, used_columns,
           chosen || [unnest([name FOR name IN used_columns IF name > coalesce(chosen[-1], '')])]
    FROM subsets
    WHERE len(chosen) < 4
)
SELECT array_to_string(chosen, ', ') AS column_set, len(chosen)::INT AS set_size,
       count(*) FILTER (disliked) AS n_negative,
       count(*) FILTER (NOT disliked) AS n_positive,
       n_negative / count(*) AS negative_rate
FROM subsets
WHERE len(chosen) > 0
GROUP BY chosen
HAVING n_negative >= 2 AND 500 * n_negative >= (SELECT count(*) FROM votes WHERE disliked)
