SELECT * EXCLUDE (referenced_object_id, referencing_object_id) FROM object_dependencies
