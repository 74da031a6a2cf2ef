SELECT source_object_name, modified_object_name FROM access_history
