WITH log AS MATERIALIZED {{first_deliveries}}
SELECT event_id, user_id, event_time AS request_time, datamodel_name, utterance
FROM log AS request
WHERE is_request AND user_id IS NOT NULL AND event_time IS NOT NULL
  AND NOT EXISTS (
      FROM log AS line
      WHERE line.is_sql AND line.user_id = request.user_id
        AND date_diff('millisecond', request.event_time, line.event_time) BETWEEN 0 AND 60000
  )
