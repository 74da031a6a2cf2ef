SELECT DISTINCT source_object_name, modified_object_name,
       s[1] AS referenced_database, s[2] AS referenced_schema, s[3] AS referenced_object_name,
       t[1] AS referencing_database, t[2] AS referencing_schema, t[3] AS referencing_object_name
FROM (
    SELECT *,
           string_split(source_object_name || '..', '.') AS s,
           string_split(modified_object_name || '..', '.') AS t
    FROM access_history
)
