-- uses: view_objects
SELECT * EXCLUDE (type_name, display_name) FROM view_objects
