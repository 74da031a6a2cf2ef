SELECT source_object_name AS object_name FROM access_history WHERE source_object_name IS NOT NULL
UNION
SELECT modified_object_name FROM access_history WHERE modified_object_name IS NOT NULL
