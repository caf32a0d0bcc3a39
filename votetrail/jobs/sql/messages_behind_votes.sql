WITH log AS MATERIALIZED {{landed_log}}
SELECT regexp_replace(regexp_extract(line.message, '^[^\n:]*'), '[0-9]+', '#', 'g') AS message_head,
       count(DISTINCT line.family) FILTER (vote.sentiment = 'negative') AS n_disliked,
       count(DISTINCT line.family) FILTER (vote.sentiment = 'positive') AS n_liked
FROM log AS line JOIN log AS vote ON vote.parent_family = line.family
WHERE line.message IS NOT NULL AND line.feedback IS NULL AND line.utterance IS NULL
  AND NOT line.is_sql
GROUP BY 1
HAVING n_disliked > 0
