-- uses: access_edges
SELECT COLUMNS('_(database|schema|name)$'),
       rank() OVER (ORDER BY referenced_database, referenced_schema, referenced_object_name)
           AS source_rank
FROM access_edges
