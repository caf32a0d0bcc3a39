-- Each event of the service log once, as it was first received.
FROM {{delivered_log}}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
