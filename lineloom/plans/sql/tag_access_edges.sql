-- uses: observed_records
SELECT COLUMNS('^referenc'),
       'TABLE' AS referenced_object_domain, 'TABLE' AS referencing_object_domain,
       'NULL' AS stage_url, 'BY_NAME' AS dependency_type
FROM observed_records
