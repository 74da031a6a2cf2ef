SELECT * FROM access_history WHERE source_object_name <> modified_object_name
