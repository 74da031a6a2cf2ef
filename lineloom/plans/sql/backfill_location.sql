-- uses: dependency_stage_pairs
SELECT DISTINCT * EXCLUDE (same_name) REPLACE (NULL::VARCHAR AS stage_url)
FROM dependency_stage_pairs
WHERE same_name IS NOT TRUE
