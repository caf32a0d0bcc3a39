WITH log AS MATERIALIZED {{landed_log}}
SELECT vote.doc_id, vote.parent_ecid, member.doc_id AS member_doc_id, member.ecid AS member_ecid
FROM log AS vote LEFT JOIN log AS member ON member.family = vote.parent_family
WHERE vote.feedback IS NOT NULL
