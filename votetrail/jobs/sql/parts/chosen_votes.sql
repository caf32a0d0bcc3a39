-- The vote dataset of "log".
SELECT * EXCLUDE (whole_lsql) FROM {{chosen_with_whole_sql}}
