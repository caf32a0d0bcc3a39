WITH log AS MATERIALIZED {{delivered_log}}
FROM {{chosen_votes}}
