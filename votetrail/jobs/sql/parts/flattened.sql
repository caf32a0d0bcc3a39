-- The well-formed documents of "landed", with the thirteen columns of the flat log added.
WITH objects AS (
    SELECT * FROM landed
    WHERE CASE WHEN json_valid(json_document) THEN json_type(json_document) = 'OBJECT' END
), texts AS (
    SELECT *, [
        CASE WHEN json_type(json_document, path) NOT IN ('OBJECT', 'ARRAY')
             THEN nullif(json_extract_string(json_document, path), '') END
        FOR path IN [
            '$.cloud.tenantid',
            '$.cloud.compartmentid',
            '$.data.category',
            '$.data.message',
            '$.data.additionalDetails.feedback',
            '$.data.additionalDetails.feedbackCategory',
            '$.data.additionalDetails.feedbackDetails',
            '$.data.additionalDetails.utterance',
            '$.data.additionalDetails.datamodelName',
            '$.data.additionalDetails.userId',
            '$.data.ecid',
            '$.data.additionalDetails.parentEcid',
            '$.time'
        ]
    ] AS t
    FROM objects
)
SELECT * EXCLUDE (t),
       t[1] AS tenant_id, t[2] AS compartment_id, t[3] AS category, t[4] AS message,
       t[5] AS feedback, t[6] AS feedback_category, t[7] AS feedback_details, t[8] AS utterance,
       t[9] AS datamodel_name, t[10] AS user_id, t[11] AS ecid, t[12] AS parent_ecid,
       t[13] AS time_text
FROM texts
