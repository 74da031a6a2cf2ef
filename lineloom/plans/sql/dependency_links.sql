SELECT DISTINCT referenced_object_id AS src, referencing_object_id AS dst
FROM object_dependencies WHERE src <> dst
