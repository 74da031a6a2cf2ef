-- uses: view_objects
SELECT NULL::VARCHAR AS guid, type_name, qualified_name, object_name AS name,
       '2025-03-03T00:00:00.000000' AS create_time
FROM view_objects
