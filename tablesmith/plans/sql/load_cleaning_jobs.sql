-- Valid stored cleaning jobs with their configuration unpacked; NULL is_active counts as active.
WITH parsed AS (
    SELECT *,
           transformation_config IS NOT NULL AND json_valid(transformation_config) AS ok
    FROM cleaning_jobs
),
fields AS (
    SELECT *,
           CASE WHEN ok THEN json_type(transformation_config, '$.key_columns') END AS keys_type,
           CASE WHEN ok AND json_type(transformation_config, '$.key_columns') = 'ARRAY'
                THEN json_extract_string(transformation_config, '$.key_columns[*]') END AS keys,
           CASE WHEN ok THEN json_extract_string(transformation_config, '$.strategy') END AS strat,
           CASE WHEN ok AND json_type(transformation_config, '$.columns') = 'ARRAY'
                THEN json_extract_string(transformation_config, '$.columns[*]') END AS cols,
           CASE WHEN ok THEN json_extract_string(transformation_config, '$.column_name') END AS col,
           CASE WHEN ok THEN json_extract_string(transformation_config, '$.operation') END AS op
    FROM parsed
)
SELECT job_id, job_name, source_table, target_table, transformation_type,
       CASE WHEN transformation_type = 'DEDUPLICATE' THEN keys END AS key_columns,
       CASE WHEN transformation_type = 'CLEAN_NULLS' THEN strat END AS strategy,
       CASE WHEN transformation_type = 'CLEAN_NULLS' THEN cols END AS columns,
       CASE WHEN transformation_type = 'STANDARDIZE' THEN col END AS column_name,
       CASE WHEN transformation_type = 'STANDARDIZE' THEN op END AS operation,
       schedule, coalesce(is_active, true) AS is_active, last_run, created_at
FROM fields
WHERE ok
  AND transformation_type IN ('DEDUPLICATE', 'CLEAN_NULLS', 'STANDARDIZE')
  AND (transformation_type <> 'DEDUPLICATE' OR coalesce(len(keys), 0) > 0)
  AND (transformation_type <> 'CLEAN_NULLS' OR strat IN ('DROP', 'FILL_ZERO', 'FILL_MEAN', 'FILL_MODE'))
  AND (transformation_type <> 'STANDARDIZE'
       OR (col IS NOT NULL AND op IN ('UPPERCASE', 'LOWERCASE', 'TRIM', 'REMOVE_SPECIAL_CHARS')))
