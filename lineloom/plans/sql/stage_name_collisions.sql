-- uses: scope_filter, scoped_stages
SELECT DISTINCT stage_id, COLUMNS('^referencing'), CASE
    WHEN referencing_object_domain <> 'STAGE' THEN 'not_a_stage'
    WHEN stage_catalog IS DISTINCT FROM referencing_database
      OR stage_schema IS DISTINCT FROM referencing_schema THEN 'other_location'
    WHEN deleted IS NOT NULL THEN 'dropped_stage'
END AS cause
FROM scope_filter JOIN scoped_stages ON stage_name = referencing_object_name
WHERE cause IS NOT NULL
