-- uses: logged_objects
WITH paths AS (
    SELECT object_name,
           printf('snowflake://wh.example/databases/%s/schemas/%s/tables/%s', p[1], p[2], p[3])
               AS path
    FROM (SELECT *, string_split(replace(object_name, '"', ''), '.') AS p FROM logged_objects)
    WHERE len(p) = 3
), tables AS (
    SELECT guid, qualified_name,
           (SELECT max(query_start_time) FROM access_history
            JOIN paths ON object_name = source_object_name WHERE path = qualified_name)
               AS last_read,
           (SELECT max(query_start_time) FROM access_history
            JOIN paths ON object_name = modified_object_name WHERE path = qualified_name)
               AS last_written
    FROM catalog_entities
    WHERE type_name = 'snowflake_table' AND starts_with(qualified_name, 'snowflake://wh.example/')
)
SELECT * FROM tables
ANTI JOIN object_dependencies ON qualified_name = 'snowflake://wh.example/databases/'
    || referenced_database || '/schemas/' || referenced_schema
    || '/tables/' || referenced_object_name
WHERE (last_read >= TIMESTAMPTZ '2025-02-01 00:00:00+00') IS NOT TRUE
