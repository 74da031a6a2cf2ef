WITH counts AS (
    SELECT extract_id, column_name, count(*) AS row_count, count(*) - count(value) AS null_count
    FROM edge_extracts UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        referenced_object_name, referenced_object_domain, referencing_database, referencing_schema,
        referencing_object_name, referencing_object_domain, dependency_type, snowflake_host))
    GROUP BY ALL
)
SELECT *, max(null_count) OVER (PARTITION BY extract_id) = 0 AS extract_valid FROM counts
