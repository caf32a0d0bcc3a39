WITH votes AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM {{first_deliveries}}
    WHERE sentiment <> 'unknown' AND event_time IS NOT NULL
)
SELECT window_start, datamodel_name,
       count(*) AS n_votes, count(*) FILTER (sentiment = 'negative') AS n_negative
FROM votes
GROUP BY 1, 2
HAVING n_negative >= 3 AND 2 * n_negative > n_votes
