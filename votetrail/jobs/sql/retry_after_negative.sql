WITH votes AS MATERIALIZED {{dataset}},
requests AS MATERIALIZED (FROM {{landed_log}} WHERE is_request)
SELECT DISTINCT ON (vote.feedback_ecid)
       vote.feedback_ecid, vote.user_id, vote.feedback_time, vote.utterance,
       retry.event_time AS retry_time, retry.utterance AS retry_utterance,
       later.feedback_category AS next_sentiment
FROM votes AS vote
LEFT JOIN requests AS retry
  ON retry.user_id = vote.user_id
 AND date_diff('millisecond', vote.feedback_time, retry.event_time) BETWEEN 1 AND 600000
LEFT JOIN votes AS later
  ON later.user_id = vote.user_id
 AND date_diff('millisecond', vote.feedback_time, later.feedback_time) BETWEEN 1 AND 600000
WHERE vote.disliked AND vote.user_id IS NOT NULL AND vote.feedback_time IS NOT NULL
ORDER BY vote.feedback_ecid, retry_time, retry_utterance, later.feedback_time, next_sentiment
