SELECT s.object_name AS source_object, s.column_name AS source_column,
       m.object_name AS target_object, w.column_name AS target_column,
       count(DISTINCT query_id) AS statements, max(query_start_time) AS last_seen
FROM access_statements,
     unnest(objects_modified) AS a(m), unnest(m.written_columns) AS b(w), unnest(w.sources) AS c(s)
WHERE s.object_name || s.column_name || m.object_name || w.column_name IS NOT NULL
GROUP BY ALL
