WITH votes AS (
    SELECT *, count(*) FILTER (sentiment = 'positive')
                  OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS run
    FROM {{first_deliveries}}
    WHERE sentiment <> 'unknown' AND user_id IS NOT NULL AND event_time IS NOT NULL
), runs AS (
    SELECT user_id, run, count(*) AS n, max(event_time) AS last_time,
           count(*) FILTER (sentiment = 'negative') AS streak
    FROM votes
    GROUP BY 1, 2
)
SELECT user_id, sum(n)::BIGINT AS n_votes, max(last_time) AS last_vote_time,
       max(streak) AS longest_streak, arg_max(streak, run) AS current_streak
FROM runs
GROUP BY 1
