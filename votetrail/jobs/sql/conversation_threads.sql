WITH RECURSIVE log AS MATERIALIZED {{landed_log}},
requests AS (FROM log WHERE is_request AND family IS NOT NULL),
parents AS MATERIALIZED (
    SELECT family,
           min(parent_family) FILTER (
               parent_family <> family AND parent_family IN (SELECT family FROM requests)
           ) AS parent
    FROM requests
    GROUP BY 1
), rooted AS (
    SELECT family, family AS root_family, 0 AS depth FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT parents.family, root_family, depth + 1 FROM parents JOIN rooted ON parent = rooted.family
)
SELECT family AS family_id, root_family, depth,
       coalesce(family IN (SELECT parent_family FROM log WHERE sentiment = 'negative'), false)
           AS disliked
FROM parents LEFT JOIN rooted USING (family)
