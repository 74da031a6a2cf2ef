SELECT *,
       snowflake_host || referenced_object_name || referenced_object_domain || referencing_database
           || referencing_schema || referencing_object_name || referencing_object_domain
           || dependency_type IS NOT NULL AS is_valid
FROM edge_extracts
