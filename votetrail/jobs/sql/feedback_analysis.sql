WITH log AS {{landed_log}}
FROM {{vote_pairs}}
