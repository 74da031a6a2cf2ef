-- uses: scan_access_history, allowed_objects
SELECT * FROM scan_access_history
WHERE source_object_name IN (FROM allowed_objects)
  AND modified_object_name IN (FROM allowed_objects)
