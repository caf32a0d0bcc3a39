-- The logs that are archived, and their folders.
SELECT log_id, regexp_replace(object_prefix, '/$', '') AS folder
FROM log_sources
WHERE category = 'diagnostic' AND is_enabled AND object_prefix <> ''
