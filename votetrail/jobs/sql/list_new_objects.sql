SELECT object_name, created, size_bytes,
       row_number() OVER (ORDER BY created, object_name) AS load_order
FROM log_objects
WHERE starts_with(object_name, 'assistant/') AND created > {{load_cursor}}
