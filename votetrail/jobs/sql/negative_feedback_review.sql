FROM {{feedback_with_lsql}} WHERE feedback_category = 'negative'
