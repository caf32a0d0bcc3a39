WITH points AS (
    SELECT DISTINCT log_id, loaded_at AS point, false AS is_open FROM raw_logs
    UNION ALL
    SELECT log_id, {{load_cursor}}, true
    FROM raw_logs
    GROUP BY log_id
    HAVING max(loaded_at) < {{load_cursor}}
), gaps AS (
    SELECT log_id, lag(point) OVER (PARTITION BY log_id ORDER BY point) AS gap_start,
           point AS gap_end, date_diff('microsecond', gap_start, gap_end) / 1000000 AS gap_seconds,
           is_open
    FROM points
)
FROM gaps WHERE gap_seconds > 6 * 3600
