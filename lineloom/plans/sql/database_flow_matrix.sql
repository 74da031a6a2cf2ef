-- uses: flow_records
SELECT ['pair', 'source', 'target', 'total'][grouping(source_database, target_database) + 1]
           AS grouping_level,
       source_database, target_database,
       count(DISTINCT [source_object_name, modified_object_name]) AS flows,
       count(DISTINCT query_id) AS statements
FROM (
    SELECT *, split_part(source_object_name, '.', 1) AS source_database,
           split_part(modified_object_name, '.', 1) AS target_database
    FROM flow_records
)
GROUP BY CUBE (source_database, target_database)
