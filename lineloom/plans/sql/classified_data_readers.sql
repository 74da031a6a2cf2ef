-- uses: propagate_classifications
WITH located AS (
    SELECT *, regexp_extract(qualified_name,
        '(?s)^snowflake://wh\.example/databases/([^/]+)/schemas/([^/]+)/[^/]+/(.+)$',
        ['d', 's', 'n']) AS piece
    FROM propagate_classifications
), tags AS (
    SELECT piece.d || '.' || piece.s || '.' || piece.n AS object, classification,
           NOT bool_or(hops = 0) AS inherited
    FROM located WHERE piece.n <> '' GROUP BY ALL
)
SELECT user_name, classification, count(DISTINCT object) AS object_count,
       count(DISTINCT object) FILTER (inherited) AS inherited_objects,
       count(DISTINCT query_id) AS statements, max(query_start_time) AS last_read
FROM access_history JOIN tags ON object = replace(source_object_name, '"', '')
GROUP BY ALL
