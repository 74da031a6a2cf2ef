-- uses: view_objects
SELECT * EXCLUDE (qualified_name, display_name) FROM view_objects
