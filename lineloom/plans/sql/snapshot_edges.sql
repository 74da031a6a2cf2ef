-- uses: checked_exports
SELECT DISTINCT * EXCLUDE (extract_id, is_valid),
       dense_rank() OVER (PARTITION BY snowflake_host ORDER BY extracted_at) AS snapshot
FROM checked_exports
WHERE extract_id NOT IN (SELECT extract_id FROM checked_exports WHERE NOT is_valid)
