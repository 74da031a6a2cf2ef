-- uses: dependency_stage_pairs
SELECT DISTINCT * EXCLUDE (same_name) REPLACE (referencing_object_name AS referenced_object_name)
FROM dependency_stage_pairs
WHERE same_name
