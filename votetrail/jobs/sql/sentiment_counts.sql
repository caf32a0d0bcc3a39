SELECT feedback_category, count(*) AS n_feedback FROM {{dataset}} GROUP BY 1
