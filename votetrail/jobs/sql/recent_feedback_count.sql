SELECT {{load_cursor}} AS as_of, count(*) AS n_recent
FROM {{dataset}}
WHERE feedback_time > {{load_cursor}} - INTERVAL 1 HOUR
