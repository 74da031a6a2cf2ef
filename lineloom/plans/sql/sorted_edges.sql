-- uses: access_edges
SELECT * FROM access_edges ORDER BY referenced_database, referenced_schema, referenced_object_name
