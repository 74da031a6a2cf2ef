-- uses: flow_records, split_object_name, allowed_objects
SELECT COLUMNS('^referenc'), query_start_time, loaded_at
FROM flow_records JOIN split_object_name USING (source_object_name, modified_object_name)
WHERE source_object_name LIKE 'PRD_%'
  AND source_object_name IN (FROM allowed_objects)
  AND modified_object_name IN (FROM allowed_objects)
