-- uses: view_objects
SELECT * EXCLUDE (type_name, qualified_name) FROM view_objects
