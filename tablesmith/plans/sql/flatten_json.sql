-- The message field of each result's JSON details.
SELECT result_id, check_id,
       CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT'
            THEN json_extract_string(details, '$.message') END AS message
FROM check_results
