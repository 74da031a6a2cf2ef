-- uses: flow_records
SELECT DISTINCT source_object_name AS src, modified_object_name AS dst FROM flow_records
