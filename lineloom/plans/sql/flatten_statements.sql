WITH sources AS (
    SELECT DISTINCT query_id, o.object_name AS source_object_name
    FROM access_statements, unnest(objects_read) AS u(o)
    WHERE o.object_name IS NOT NULL
), targets AS (
    SELECT DISTINCT query_id, o.object_name AS modified_object_name
    FROM access_statements, unnest(objects_modified) AS u(o)
    WHERE o.object_name IS NOT NULL
)
SELECT DISTINCT query_id, query_start_time, user_name, source_object_name, modified_object_name
FROM sources FULL JOIN targets USING (query_id) JOIN access_statements USING (query_id)
