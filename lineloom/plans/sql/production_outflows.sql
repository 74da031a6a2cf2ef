-- uses: flow_records, logged_objects
WITH production AS (
    SELECT object_name FROM logged_objects
    WHERE translate(trim(replace(split_part(object_name, '.', 1), '"', ''), ' '),
                    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
          IN ('PRD_RAW', 'PRD_INT', 'PRD_PDT')
)
SELECT source_object_name, modified_object_name, count(DISTINCT query_id) AS statements,
       count(DISTINCT user_name) AS user_count, max(query_start_time) AS last_seen,
       first(user_name ORDER BY query_start_time DESC, user_name NULLS LAST) AS last_user
FROM flow_records
WHERE source_object_name IN (FROM production) AND modified_object_name NOT IN (FROM production)
GROUP BY ALL
